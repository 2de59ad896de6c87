SELECT maker, count(*) AS products,
    count(*) FILTER (stock > 0) AS in_stock,
    count(*) FILTER (made_to_order <> '') AS made_to_order,
    count(*) FILTER (special_order <> '') AS special_order,
    count(*) FILTER (order_unit <> '') AS lot_only,
    count(*) FILTER (image_url = '') AS no_image,
    count(*) FILTER (list_price = 999999) AS open_price,
    median(cost / list_price) FILTER (cost > 0 AND list_price <> 999999) AS median_cost_rate
FROM sellable_catalog
GROUP BY maker
