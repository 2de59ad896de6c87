SELECT jan, ingest_seq, scraped_at, list_price, cost, stock, proper_stock,
    count(*) OVER (PARTITION BY jan) AS sightings
FROM cleaned_sides
WHERE side = 'new' AND jan <> '0000000000000'
QUALIFY row_number() OVER (PARTITION BY jan ORDER BY scraped_at DESC, ingest_seq DESC) = 1
