SELECT * FROM dedup_first
WHERE jan IN (SELECT jan FROM records_clean GROUP BY jan HAVING count(DISTINCT (name, part_no)) = 1)
