SELECT * EXCLUDE (ingest_seq, process_no, scraped_at, known),
    if(known, 'updated', 'inserted') AS origin
FROM first_per_part
UNION ALL
SELECT *, 'kept' FROM prior_snapshot
WHERE coalesce(part_no, '') NOT IN (SELECT coalesce(part_no, '') FROM raw_records)
