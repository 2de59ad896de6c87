SELECT listing_id, maker, base_price,
    CASE WHEN maker IS NULL THEN 'no_maker'
        WHEN (base_price BETWEEN 0 AND 10000000) IS NOT TRUE THEN 'no_band'
        WHEN regexp_matches(part_no, '[A-Z0-9]') IS NOT TRUE THEN 'no_char'
        WHEN regexp_matches(name,
            '[あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわゐゑをん]'
        ) IS NOT TRUE THEN 'no_kana'
        ELSE 'over_full' END AS reason
FROM site_listings
WHERE listing_id NOT IN (
    SELECT listing_id
    FROM site_listings JOIN search_plan USING (maker)
    WHERE NOT over_full AND (price_lo IS NULL OR base_price BETWEEN price_lo AND price_hi)
        AND (part_char IS NULL OR contains(part_no, part_char))
        AND (kana IS NULL OR contains(name, kana))
)
