SELECT * EXCLUDE (side), min(side) AS side
FROM (
    SELECT *, 'old' AS side FROM prior_snapshot
    UNION ALL
    SELECT * EXCLUDE (ingest_seq, process_no, scraped_at), 'new' FROM raw_records
)
GROUP BY ALL
HAVING count(*) = 1
