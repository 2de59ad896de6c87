WITH texts AS (
    SELECT page_id, string_agg(text, '' ORDER BY place) AS text FROM page_tags GROUP BY ALL
), notices AS (
    SELECT n.page_id, arg_min(i.text, i.place) AS notice
    FROM page_elements n
    JOIN page_elements i ON i.page_id = n.page_id AND i.place BETWEEN n.place AND n.ends_at
    WHERE n.name = 'div' AND 'bl_coment-wrap' IN n.classes AND i.name = 'li'
    GROUP BY ALL
), expired AS (
    SELECT page_id FROM page_elements
    WHERE name = 'div' AND list_has_all(classes, ['modal', 'el_modal-wrap'])
        AND contains(tag, ' data-modalindex="99"')
        AND NOT contains(replace(tag, ' ', ''), 'display:none')
)
SELECT DISTINCT page_id, process_no, CASE
    WHEN coalesce(html, '') = '' THEN 'no_html'
    WHEN contains(notice, 'ログアウトしました') THEN 'logged_out'
    WHEN page_id IN (FROM expired) THEN 'expired'
    WHEN contains(text, '該当商品が多すぎるので検索条件を追加してください') THEN 'over_full'
    WHEN contains(text, '該当商品がありませんでした') THEN 'no_hit'
    WHEN NOT regexp_matches(landed_url, 'search_error|/search_detail') THEN 'ok'
    ELSE 'bad_url' END AS state
FROM result_pages LEFT JOIN texts USING (page_id) LEFT JOIN notices USING (page_id)
