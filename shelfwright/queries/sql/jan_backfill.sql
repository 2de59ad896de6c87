WITH coded AS (
    SELECT r.ingest_seq, r.maker, r.part_no, nullif(c.jan, '0000000000000') AS code
    FROM raw_records r LEFT JOIN records_clean c USING (ingest_seq)
)
SELECT r.ingest_seq, r.maker, r.part_no, count(DISTINCT donor.code) AS candidates,
    if(candidates = 1, max(donor.code), NULL) AS proposed_jan
FROM coded r
LEFT JOIN coded donor ON donor.maker = nullif(r.maker, '') AND donor.part_no = nullif(r.part_no, '')
WHERE r.code IS NULL
GROUP BY r.ingest_seq, r.maker, r.part_no
