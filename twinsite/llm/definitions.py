"""Reference SQL (DuckDB dialect) that the tests validate the queries against. Not designed to scale."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_page_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_page_id, NULL) AS refers_to
FROM payloads
"""

# Ground truth for measuring recall. The nearest-neighbour search is approximate, so its results may differ.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
      AND (list_min(embedding) != 0 OR list_max(embedding) != 0)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector) AS score
    FROM usable asking JOIN usable other ON asking.vec_id != other.vec_id AND len(asking.vector) = len(other.vector)
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
