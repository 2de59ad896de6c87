-- Each distinct page's tags in order, with their depth and the text up to the next tag.
-- Of the named entities, only those that a browser writes are decoded.
WITH pieces AS (
    SELECT page_id, generate_subscripts(found, 1) AS place, unnest(found) AS piece
    FROM (
        SELECT DISTINCT page_id, regexp_extract_all(
            '<br>' || regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '<[^<]*'
        ) AS found
        FROM result_pages
    )
), tags AS (
    SELECT page_id, place,
        regexp_extract(piece, '^<(?:"[^"]*"|[^">])*>') AS tag,
        regexp_extract(tag, '\w+') AS name,
        CASE WHEN tag LIKE '</%' THEN -1 WHEN name IN ('br', 'hr', 'img', 'input', 'link', 'meta')
            THEN 0 ELSE 1 END AS step,
        regexp_extract_all(piece[length(tag) + 1:], '&#?\w+;|[^&]+|&') AS parts
    FROM pieces
)
SELECT page_id, place, tag, name, step,
    sum(step) OVER (PARTITION BY page_id ORDER BY place) + (step = -1)::INT AS depth,
    coalesce(array_to_string([
        CASE WHEN part LIKE '&#%' THEN chr(('0' || part[3:-2])::INT) ELSE coalesce(
            MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)}[part],
            part
        ) END FOR part IN parts
    ], ''), '') AS text
FROM tags
