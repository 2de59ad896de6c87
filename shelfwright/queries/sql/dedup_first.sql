SELECT * FROM records_clean
QUALIFY row_number() OVER (PARTITION BY jan ORDER BY ingest_seq) = 1
