SELECT ingest_seq, list_price_text, list_price, cost_text, cost
FROM cleaned_sides
WHERE side = 'new'
