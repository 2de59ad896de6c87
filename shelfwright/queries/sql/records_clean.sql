SELECT * EXCLUDE (side, scraped_at, list_price_text, cost_text)
FROM cleaned_sides
WHERE side = 'new'
