SELECT coalesce(part_no, '') AS part_no, ingest_seq, maker, item_url
FROM first_per_part
WHERE NOT known
