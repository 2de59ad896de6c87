SELECT maker, count(listing_id) AS hits,
    CASE WHEN hits = 0 THEN 'skip' WHEN hits <= 20 THEN 'whole' ELSE 'split' END AS decision
FROM (SELECT DISTINCT maker FROM maker_suggestions WHERE maker <> '')
LEFT JOIN site_listings USING (maker)
GROUP BY maker
