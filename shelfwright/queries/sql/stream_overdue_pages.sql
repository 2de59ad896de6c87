WITH fetches AS (
    SELECT * FROM (SELECT DISTINCT page_id, fetched_at FROM result_pages)
    JOIN page_states USING (page_id) JOIN page_hit_counts USING (page_id)
), announced AS (
    SELECT page_id, unnest(generate_series(2, page_count)) AS page_no, search_key, process_no,
        fetched_at AS announced_at, fetched_at + INTERVAL 10 MINUTES AS due_at
    FROM fetches f WHERE state = 'ok' AND f.page_no = 1
)
SELECT a.*, count(f.page_id) AS failed_fetches
FROM announced a
LEFT JOIN fetches f ON f.search_key = a.search_key AND f.page_no = a.page_no
    AND f.fetched_at BETWEEN a.announced_at AND a.due_at
GROUP BY ALL
HAVING count(*) FILTER (f.state IN ('ok', 'over_full', 'no_hit')) = 0
