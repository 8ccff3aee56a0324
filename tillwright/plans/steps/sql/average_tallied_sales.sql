-- The mean sales of all tallied products.
WITH entries AS (
    SELECT tally_id, store_id, week_end, entry.product AS product, entry.sales AS sales
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM product_tallies)
    WHERE entry.product IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY tally_id, entry.product)
)
SELECT avg(sales) AS average_sales FROM entries
