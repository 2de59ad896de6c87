SELECT ingest_seq, jan,
    count(*) OVER (PARTITION BY jan) AS jan_records,
    min(ingest_seq) OVER (PARTITION BY jan) AS first_seq,
    CASE WHEN ingest_seq = first_seq THEN 'first'
        WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY jan, name, part_no) THEN 'repeat'
        ELSE 'conflict' END AS kind
FROM records_clean
QUALIFY jan_records > 1
