WITH RECURSIVE halves AS (
    SELECT s.maker, part_char, kana, price_lo AS lo, price_hi AS hi, list(base_price) AS prices
    FROM kana_split s JOIN site_listings l USING (maker)
    WHERE over_full AND base_price BETWEEN price_lo AND price_hi
        AND contains(part_no, part_char) AND contains(name, kana)
    GROUP BY ALL
    UNION ALL
    SELECT maker, part_char, kana, half[1], half[2],
        list_filter(prices, lambda p: p BETWEEN half[1] AND half[2])
    FROM (
        SELECT *, unnest([[lo, (lo + hi) // 2], [(lo + hi) // 2 + 1, hi]]) AS half
        FROM halves
        WHERE len(prices) > 20 AND hi - lo > 10
    )
), segments AS (
    SELECT maker, count(*) AS hits, 'maker' AS level
    FROM site_listings WHERE maker IS NOT NULL GROUP BY maker HAVING count(*) <= 20
    UNION ALL BY NAME
    SELECT *, 'band' AS level FROM price_band_counts WHERE decision = 'whole'
    UNION ALL BY NAME
    SELECT *, 'char' AS level FROM part_char_split WHERE NOT over_full
    UNION ALL BY NAME
    SELECT *, 'kana' AS level FROM kana_split WHERE NOT over_full
    UNION ALL BY NAME
    SELECT maker, part_char, kana, lo AS price_lo, hi AS price_hi, len(prices) AS hits,
        'price' AS level
    FROM halves WHERE len(prices) > 0 AND (len(prices) <= 20 OR hi - lo <= 10)
)
SELECT maker, price_lo, price_hi, part_char, kana, level, hits, hits > 20 AS over_full FROM segments
