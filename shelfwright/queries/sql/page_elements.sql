-- List items and the elements with a class, each up to the next tag of its depth.
WITH paired AS (
    SELECT *, lead(place) OVER (PARTITION BY page_id, depth ORDER BY place) AS ends_at
    FROM page_tags WHERE step != 0
)
SELECT e.page_id, e.place, e.ends_at, e.name, e.tag,
    string_split(regexp_extract(e.tag, ' class="([^"]*)"', 1), ' ') AS classes,
    string_agg(t.text, '' ORDER BY t.place) AS text,
    arg_min(t.tag, t.place) FILTER (t.name = 'img') AS first_image,
    arg_min(t.tag, t.place) FILTER (t.name = 'a') AS first_link
FROM paired e
JOIN page_tags t ON t.page_id = e.page_id AND t.place >= e.place AND t.place < e.ends_at
WHERE e.step = 1 AND (e.name = 'li' OR contains(e.tag, ' class='))
GROUP BY e.page_id, e.place, e.ends_at, e.name, e.tag
