SELECT jan, count(*) AS records, count(DISTINCT name) AS names, count(DISTINCT part_no) AS part_nos,
    count(DISTINCT maker) AS makers, min(cost) AS min_cost, max(cost) AS max_cost,
    min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM records_clean
GROUP BY jan
HAVING count(*) > 1
