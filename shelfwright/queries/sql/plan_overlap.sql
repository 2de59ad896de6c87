WITH makers AS (
    SELECT l.maker, count(*) AS listings, count(*) - count(u.listing_id) AS reached
    FROM site_listings l LEFT JOIN plan_uncovered u ON u.listing_id = l.listing_id
    WHERE l.maker IS NOT NULL
    GROUP BY l.maker
)
SELECT m.maker, listings, count(hits) AS searches, coalesce(sum(hits), 0)::BIGINT AS fetched,
    reached, sum(hits) / nullif(reached, 0) AS repeat_factor
FROM makers m LEFT JOIN search_plan s ON s.maker = m.maker AND NOT over_full
GROUP BY m.maker, listings, reached
