SELECT * REPLACE (coalesce(jan, '') AS jan)
FROM raw_records
WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_records GROUP BY coalesce(jan, ''))
