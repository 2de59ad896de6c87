WITH sides AS (
    SELECT *, 'old' AS side FROM prior_snapshot
    UNION ALL
    SELECT * EXCLUDE (ingest_seq, process_no, scraped_at), 'new' FROM raw_records
)
SELECT side, field_name, count(*) AS records, count(*) - count(value) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (regexp_matches(value, '[\r\n]')) AS broken_values,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM sides UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (side))))
GROUP BY side, field_name
