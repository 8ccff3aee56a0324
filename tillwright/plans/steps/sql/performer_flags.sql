-- Every tallied product as a top or a low performer.
WITH entries AS (
    SELECT tally_id, store_id, week_end, entry.product AS product, entry.sales AS sales
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM product_tallies)
    WHERE entry.product IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY tally_id, entry.product)
)
SELECT
    tally_id, product, sales,
    CASE WHEN sales >= 500 THEN 'top performer' WHEN sales < 500 THEN 'low performer' END AS flag
FROM entries
