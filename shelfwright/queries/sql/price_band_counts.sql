WITH bands AS (
    SELECT maker,
        unnest([0, 51, 101, 301, 1201, 6001, 36001, 252001, 2016001])::BIGINT AS price_lo,
        unnest([50, 100, 300, 1200, 6000, 36000, 252000, 2016000, 10000000])::BIGINT AS price_hi
    FROM (SELECT maker FROM site_listings WHERE maker IS NOT NULL GROUP BY 1 HAVING count(*) > 20)
)
SELECT b.maker, price_lo, price_hi, count(listing_id) AS hits,
    CASE WHEN hits = 0 THEN 'skip' WHEN hits <= 20 THEN 'whole' ELSE 'split' END AS decision
FROM bands b
LEFT JOIN site_listings l ON l.maker = b.maker AND base_price BETWEEN price_lo AND price_hi
GROUP BY b.maker, price_lo, price_hi
