WITH cards AS (
    SELECT page_id, place, ends_at,
        row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS card_no
    FROM page_elements WHERE 'bl_item-area' IN classes
), parts AS (
    SELECT c.page_id, c.card_no, e.name || '.' || css AS selector, text, first_image, first_link
    FROM cards c
    JOIN page_elements e ON e.page_id = c.page_id AND e.place BETWEEN c.place AND c.ends_at,
        unnest(e.classes) own(css)
    QUALIFY row_number() OVER (PARTITION BY c.page_id, card_no, selector ORDER BY e.place) = 1
), labels(selector, rank, label, field) AS (
    VALUES ('dl.el_info-list', 1, '商品コード', 'order_no'), ('dl.el_info-list', 2, '品番', 'part_no'),
        ('dl.el_info-list', 3, 'JANコード', 'jan'), ('dl.bl_item-data', 1, '定価', 'list_price'),
        ('dl.bl_item-data', 2, '仕切価格', 'cost'), ('dl.bl_item-data', 3, '最低出荷単位', 'order_unit'),
        ('dl.bl_stock-quantity', 1, '在庫', 'stock')
), labelled AS (
    SELECT page_id, card_no, line_no, arg_min(field, rank) AS field, lines[line_no + 1] AS value
    FROM (
        SELECT *, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS lines FROM parts)
    )
    JOIN labels USING (selector)
    WHERE contains(lines[line_no], label)
    GROUP BY page_id, card_no, selector, line_no, value
), fields AS (
    SELECT page_id, card_no, field, arg_max_null(value, line_no) AS value FROM labelled GROUP BY ALL
    UNION ALL
    SELECT page_id, card_no, selector, CASE selector
        WHEN 'figure.el_item-img' THEN regexp_extract_all(first_image, ' src="([^"]*)"', 1)[1]
        WHEN 'section.bl_item-spec' THEN regexp_extract_all(first_link, ' href="([^"]*)"', 1)[1]
    END.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&')
    FROM parts WHERE selector IN ('figure.el_item-img', 'section.bl_item-spec')
    UNION ALL
    SELECT page_id, card_no, selector, text
    FROM parts WHERE selector IN ('h2.el_lv02headline-ver03', 'button.cart_add')
), gathered AS (
    SELECT page_id, card_no, map_from_entries(list((field, value))) AS f FROM fields GROUP BY ALL
), titled AS (
    SELECT *, replace(
        regexp_replace(f['h2.el_lv02headline-ver03'], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), chr(10), ''
    ) AS title, strpos(title, '／') AS slash
    FROM cards LEFT JOIN gathered USING (page_id, card_no)
)
SELECT page_id, card_no, f['jan'] AS jan, f['part_no'] AS part_no, title[slash + 1:] AS name,
    replace(f['list_price'], ',', '') AS list_price, replace(f['cost'], ',', '') AS cost,
    f['order_unit'] AS order_unit, f['stock'] AS stock, f['figure.el_item-img'] AS image_url,
    f['section.bl_item-spec'] AS item_url, if(slash > 0, title[:slash - 1], NULL) AS maker,
    f['order_no'] AS order_no,
    if(contains(f['button.cart_add'], 'カートに入れる'), '選択', '廃番') AS status
FROM titled
