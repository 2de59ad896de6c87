WITH RECURSIVE halves AS (
    SELECT maker, 0::BIGINT AS lo, 10000000::BIGINT AS hi, 0 AS depth, list(base_price) AS prices
    FROM site_listings
    WHERE maker IS NOT NULL AND base_price BETWEEN 0 AND 10000000
    GROUP BY maker
    UNION ALL
    SELECT maker, half[1], half[2], depth + 1,
        list_filter(prices, lambda p: p BETWEEN half[1] AND half[2])
    FROM (
        SELECT *, unnest([[lo, (lo + hi) // 2], [(lo + hi) // 2 + 1, hi]]) AS half
        FROM halves
        WHERE len(prices) > 20 AND hi - lo > 10
    )
)
SELECT maker, lo AS price_lo, hi AS price_hi, depth, len(prices) AS hits, hits > 20 AS over_full
FROM halves
WHERE hits > 0 AND (hits <= 20 OR hi - lo <= 10)
