WITH firsts AS (
    SELECT * FROM raw_records
    WHERE maker <> '' AND part_no <> ''
    QUALIFY row_number() OVER (PARTITION BY maker, part_no ORDER BY ingest_seq) = 1
)
SELECT r.maker, r.part_no, r.ingest_seq AS first_seq, r.item_url,
    count(DISTINCT s.maker) AS other_makers
FROM firsts r JOIN prior_snapshot s ON s.part_no = r.part_no AND s.maker <> ''
GROUP BY ALL
HAVING bool_and(s.maker <> r.maker)
