SELECT * EXCLUDE (ingest_seq, process_no, scraped_at), count(*) AS copies
FROM raw_records
GROUP BY ALL
