-- The receipts that differ between the sites, with the columns in which they do.
WITH compared AS (
    SELECT receipt_id, count(p.receipt_id) AS in_source, count(r.receipt_id) AS target_rows,
           concat_ws(',',
               CASE WHEN bool_or(p.branch_code IS DISTINCT FROM r.branch_code) THEN 'branch_code' END,
               CASE WHEN bool_or(p.fee IS DISTINCT FROM r.fee) THEN 'fee' END,
               CASE WHEN bool_or(p.fx_rate IS DISTINCT FROM r.fx_rate) THEN 'fx_rate' END,
               CASE WHEN bool_or(p.issued_at IS DISTINCT FROM r.issued_at) THEN 'issued_at' END,
               CASE WHEN bool_or(p.legs IS DISTINCT FROM r.legs) THEN 'legs' END,
               CASE WHEN bool_or(p.note IS DISTINCT FROM r.note) THEN 'note' END,
               CASE WHEN bool_or(p.payee IS DISTINCT FROM r.payee) THEN 'payee' END,
               CASE WHEN bool_or(p.printed IS DISTINCT FROM r.printed) THEN 'printed' END,
               CASE WHEN bool_or(p.seal IS DISTINCT FROM r.seal) THEN 'seal' END,
               CASE WHEN bool_or(list_sort(map_entries(p.tags)) IS DISTINCT FROM list_sort(map_entries(r.tags)))
                    THEN 'tags' END,
               CASE WHEN bool_or(p.transaction_id IS DISTINCT FROM r.transaction_id) THEN 'transaction_id' END,
               CASE WHEN bool_or(p.value_date IS DISTINCT FROM r.value_date) THEN 'value_date' END
           ) AS names
    FROM primary_receipts p FULL JOIN replica_receipts r USING (receipt_id) GROUP BY 1
)
SELECT receipt_id,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN in_source = 0 THEN 'unexpected'
            WHEN names <> '' THEN 'changed' ELSE 'repeated' END AS status,
       target_rows, CASE WHEN status = 'changed' THEN names END AS changed_columns
FROM compared WHERE in_source = 0 OR target_rows <> 1 OR names <> ''
