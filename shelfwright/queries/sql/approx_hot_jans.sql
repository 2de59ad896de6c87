SELECT jan, count(*) AS records_estimate
FROM records_clean
GROUP BY jan
HAVING count(*) > 0.002 * (SELECT count(*) FROM records_clean)
