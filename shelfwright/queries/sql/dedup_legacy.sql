WITH contested AS (
    SELECT jan FROM jan_repeat_marks WHERE kind = 'conflict'
    UNION
    (SELECT jan FROM jan_repeat_marks WHERE kind = 'repeat' ORDER BY ingest_seq LIMIT 1)
)
SELECT * FROM dedup_first WHERE jan NOT IN (SELECT jan FROM contested)
UNION ALL
(SELECT * FROM records_clean WHERE jan IN (SELECT jan FROM contested) ORDER BY ingest_seq LIMIT 1)
