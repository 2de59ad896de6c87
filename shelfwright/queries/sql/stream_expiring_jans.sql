WITH timed AS (
    SELECT *, coalesce(epoch_us(max(fetched_at) OVER (
        PARTITION BY process_no ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - epoch_us(fetched_at) > 86400000000, false) AS late
    FROM (SELECT DISTINCT page_id, process_no, fetched_at FROM result_pages)
)
SELECT page_id, card_no, process_no, fetched_at, coalesce(c.jan, '') AS jan, CASE
    WHEN late THEN 'late'
    WHEN row_number() OVER (
        PARTITION BY process_no, late, coalesce(c.jan, ''), epoch_us(fetched_at) // 86400000000
        ORDER BY page_id, card_no
    ) > 1 THEN 'repeat'
    ELSE 'passed' END AS verdict
FROM timed JOIN page_states USING (page_id, process_no) JOIN cards_extract c USING (page_id)
WHERE state = 'ok' AND status = '選択'
