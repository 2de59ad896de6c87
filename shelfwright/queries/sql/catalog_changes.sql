WITH offers AS (
    SELECT side, jan, min(list_price) AS price, min(cost) FILTER (cost > 0) AS cost,
        bool_or(stock > 0) AS in_stock
    FROM cleaned_sides
    WHERE jan <> '0000000000000'
    GROUP BY side, jan
)
SELECT jan,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    o.price AS old_price, n.price AS new_price, o.cost AS old_cost, n.cost AS new_cost,
    o.in_stock AS old_in_stock, n.in_stock AS new_in_stock
FROM (SELECT * FROM offers WHERE side = 'old') o
FULL JOIN (SELECT * FROM offers WHERE side = 'new') n USING (jan)
WHERE o.price IS DISTINCT FROM n.price OR o.cost IS DISTINCT FROM n.cost
    OR o.in_stock IS DISTINCT FROM n.in_stock
