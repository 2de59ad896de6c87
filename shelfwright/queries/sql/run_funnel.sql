SELECT replace(replace(coalesce(r.maker, ''), chr(10), chr(12288)), chr(13), '') AS maker,
    count(*) AS records,
    count(*) FILTER (c.jan IS NULL) AS no_jan,
    count(*) FILTER (c.jan IS NOT NULL AND f.jan IS NULL) AS repeated,
    count(*) FILTER (f.jan IS NOT NULL AND s.jan IS NULL) AS no_margin,
    count(s.jan) AS sellable
FROM raw_records r
LEFT JOIN records_clean c USING (ingest_seq)
LEFT JOIN dedup_first f USING (ingest_seq)
LEFT JOIN sellable_catalog s USING (ingest_seq)
GROUP BY 1
