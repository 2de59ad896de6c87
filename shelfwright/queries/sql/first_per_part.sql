-- The first raw record of each part number, and whether the snapshot has that part number.
SELECT *, coalesce(part_no, '') IN (SELECT coalesce(part_no, '') FROM prior_snapshot) AS known
FROM raw_records
QUALIFY row_number() OVER (PARTITION BY coalesce(part_no, '') ORDER BY ingest_seq) = 1
