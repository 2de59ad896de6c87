WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR list_price IS DISTINCT FROM lag(list_price) OVER w
        OR cost IS DISTINCT FROM lag(cost) OVER w AS opens
    FROM cleaned_sides
    WHERE side = 'new' AND jan <> '0000000000000'
    WINDOW w AS (PARTITION BY jan ORDER BY scraped_at, ingest_seq)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY jan ORDER BY scraped_at, ingest_seq) AS version_no
    FROM marked
)
SELECT jan, version_no, list_price, cost, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY jan ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY jan, version_no, list_price, cost
