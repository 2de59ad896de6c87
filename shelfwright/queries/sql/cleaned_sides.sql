-- Every clean column of this run's records (side 'new') and of the snapshot's (side 'old').
-- DuckDB has no NFKC, so only full-width, circled and squared digits are expanded in the stock.
WITH sides AS (
    SELECT *, 'new' AS side FROM raw_records
    UNION ALL BY NAME
    SELECT *, 'old' AS side FROM prior_snapshot
), one_line AS (
    SELECT side, ingest_seq, scraped_at,
        replace(replace(coalesce(COLUMNS(* EXCLUDE (side, ingest_seq, process_no, scraped_at)), ''),
            chr(10), chr(12288)), chr(13), '')
    FROM sides
    WHERE jan <> ''
), texts AS (
    SELECT side, ingest_seq, scraped_at, part_no, item_url, maker, order_no,
        regexp_extract(regexp_replace(jan, '[ \x{3000}]', '', 'g'), '[0-9]+') AS digits,
        regexp_replace(
            replace(regexp_replace(regexp_replace(name, '\x{3000}$', ''), ' $', ''), '－', '-'),
            '^[\t-\r\x{85}\pZ]+', '') AS clean_name,
        replace(list_price, ',', '') AS price,
        CASE
            WHEN contains(price, 'OPEN') OR price IN ('', '0', ' ', chr(12288), 'ー', '-', '－')
                THEN '999999'
            WHEN regexp_matches(price, '[0-9]')
                THEN coalesce(nullif(ltrim(regexp_extract(price, '[0-9]+'), '0'), ''), '0')
            ELSE price
        END AS list_price_text,
        regexp_replace(replace(cost, ',', ''), '^-$', '-1') AS cost_text,
        contains(name, '受注生産') AS to_order,
        stock = '取寄品' AS special,
        coalesce(try_cast(regexp_extract(order_unit, '[0-9]+') AS DOUBLE) >= 2, false) AS in_lots,
        array_to_string(list_transform(string_split(stock, ''), lambda c: CASE
            WHEN c BETWEEN '０' AND '９' THEN (unicode(c) - unicode('０'))::VARCHAR
            WHEN c BETWEEN '①' AND '⑳' THEN (unicode(c) - unicode('①') + 1)::VARCHAR
            WHEN c = '㎡' THEN 'm2'
            ELSE c END), '') AS stock_text,
        coalesce(try_cast(regexp_extract(stock_text, '[0-9]+') AS BIGINT), 0) AS quantity,
        'https://shop.example' || nullif(image_url, '') AS image
    FROM one_line
)
SELECT side, ingest_seq, scraped_at, part_no,
    lpad(digits, greatest(length(digits), 13)::INTEGER, '0') AS jan,
    clean_name AS name,
    list_price_text,
    try_cast(nullif(regexp_extract(list_price_text, '[0-9]+'), '') AS BIGINT) AS list_price,
    cost_text,
    CASE WHEN regexp_full_match(cost_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(cost_text AS DOUBLE) END AS cost,
    if(to_order, '受注生産', '') AS made_to_order,
    if(special, '取寄', '') AS special_order,
    if(in_lots, '有', '') AS order_unit,
    if(to_order OR special OR in_lots, 0, quantity) AS stock,
    CASE WHEN to_order THEN 0 WHEN special THEN 999 ELSE quantity END AS proper_stock,
    if(NOT regexp_matches(image, '[ \t\x{3000}]|https://shop\.example/img/0?\.jpg'), image, '')
        AS image_url,
    item_url, maker, order_no
FROM texts
