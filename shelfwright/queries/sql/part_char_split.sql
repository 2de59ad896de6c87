WITH searches AS (
    SELECT *, unnest(string_split('ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', '')) AS part_char
    FROM price_band_counts
    WHERE decision = 'split'
)
SELECT s.maker, price_lo, price_hi, part_char, count(*) AS hits, count(*) > 20 AS over_full
FROM searches s JOIN site_listings l USING (maker)
WHERE base_price BETWEEN price_lo AND price_hi AND contains(part_no, part_char)
GROUP BY ALL
