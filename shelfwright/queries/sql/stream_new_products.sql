SELECT * FROM records_clean
WHERE list_price > cost AND ingest_seq IN (
    SELECT ingest_seq FROM raw_records ANTI JOIN prior_snapshot USING (part_no) WHERE part_no <> ''
)
QUALIFY row_number() OVER (PARTITION BY jan ORDER BY ingest_seq) = 1
