-- Every tallied product with its tier, beside its tally's total and average.
WITH entries AS (
    SELECT tally_id, store_id, week_end, entry.product AS product, entry.sales AS sales
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM product_tallies)
    WHERE entry.product IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY tally_id, entry.product)
), tiered AS (
    SELECT
        tally_id, product, sales,
        CASE
            WHEN sales > 900 THEN 'Top Seller'
            WHEN sales > 500 THEN 'Mid Performer'
            WHEN sales <= 500 THEN 'Low Performer'
        END AS tier,
        product || ': ' || tier AS message
    FROM entries
)
SELECT *, coalesce(sum(sales) OVER tally, 0)::BIGINT AS total_sales, avg(sales) OVER tally AS average_sales
FROM tiered
WINDOW tally AS (PARTITION BY tally_id)
