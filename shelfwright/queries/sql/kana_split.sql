WITH searches AS (
    SELECT *, unnest(string_split(
        'あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわゐゑをん',
        '')) AS kana
    FROM part_char_split
    WHERE over_full
)
SELECT s.maker, price_lo, price_hi, part_char, kana, count(*) AS hits, count(*) > 20 AS over_full
FROM searches s JOIN site_listings l USING (maker)
WHERE base_price BETWEEN price_lo AND price_hi AND contains(part_no, part_char)
    AND contains(name, kana)
GROUP BY ALL
