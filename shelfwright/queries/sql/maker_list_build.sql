SELECT maker, row_number() OVER (ORDER BY min(suggestion_id)) - 1 AS position,
    arg_min(typed_kana, suggestion_id) AS typed_kana
FROM maker_suggestions
WHERE maker <> ''
GROUP BY maker
