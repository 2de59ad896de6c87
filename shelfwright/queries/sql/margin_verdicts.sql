SELECT ingest_seq, list_price, cost, list_price - cost AS margin,
    CASE WHEN list_price IS NULL THEN 'no_price'
        WHEN cost IS NULL THEN 'no_cost'
        WHEN cost = 0 THEN 'zero_cost'
        WHEN list_price > cost THEN 'kept'
        ELSE 'no_margin' END AS verdict
FROM records_clean
