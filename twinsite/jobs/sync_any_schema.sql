-- After a full sync the replica holds every receipt; its tags are shown as entries sorted by key.
SELECT * REPLACE (list_sort(map_entries(tags)) AS tags)
FROM primary_receipts
