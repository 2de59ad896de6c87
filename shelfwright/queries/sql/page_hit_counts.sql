-- A parameter is unescaped twice. A run of escapes that is not UTF-8 becomes one U+FFFD.
WITH RECURSIVE requests AS (
    SELECT DISTINCT page_id, regexp_extract(request_url, '^[^#?]*') AS address,
        string_split(regexp_extract(request_url, '^[^#?]*\?([^#]*)', 1), '&') AS pairs
    FROM result_pages
), unescaped(page_id, place, name, value, times) AS (
    SELECT page_id, place, split_part(pair, '=', 1),
        replace(regexp_extract(pair, '(?s)=(.*)', 1), '+', ' '), 0
    FROM requests, unnest(pairs) WITH ORDINALITY own(pair, place)
    UNION ALL
    SELECT page_id, place, name, array_to_string([
        if(regexp_matches(part, '^%.'), coalesce(try(url_decode(part)), chr(65533)), part)
        FOR part IN regexp_extract_all(value, '(?:%[0-9A-Fa-f]{2})+|[^%]+|%')
    ], ''), times + 1
    FROM unescaped WHERE times < 2 AND value != ''
), parameters AS (
    SELECT page_id, name, arg_min(value, place) AS value FROM unescaped WHERE times = 2 GROUP BY ALL
), searches AS (
    SELECT page_id, any_value(value) FILTER (name = 'page') AS page,
        string_agg(name || '=' || replace(url_encode(value), '%20', '+'), '&' ORDER BY name)
            FILTER (name != 'page') AS query
    FROM parameters GROUP BY ALL
), counters AS (
    SELECT page_id, regexp_extract_all(
        translate(arg_min(text, place), '０１２３４５６７８９', '0123456789'), '[0-9]+'
    ) AS numbers
    FROM page_elements WHERE name = 'div' AND 'bl_hit-count' IN classes GROUP BY ALL
)
SELECT page_id,
    lower(address[:strpos(address, ':')])
        || regexp_replace(address[strpos(address, ':') + 1:], ';[^/]*$', '')
        || '?' || coalesce(query, '') AS search_key,
    if(regexp_full_match(page, '[0-9]{1,9}'), page, '1')::BIGINT AS page_no,
    try_cast(numbers[1] AS BIGINT) AS total_hits,
    try_cast(numbers[-1] AS BIGINT) AS page_count
FROM requests LEFT JOIN searches USING (page_id) LEFT JOIN counters USING (page_id)
