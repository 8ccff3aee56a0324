-- Totals, averages and tier counts per product over all tallies.
WITH entries AS (
    SELECT tally_id, store_id, week_end, entry.product AS product, entry.sales AS sales
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM product_tallies)
    WHERE entry.product IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY tally_id, entry.product)
)
SELECT
    product, count(*) AS n_tallies, count(DISTINCT store_id) AS n_stores,
    coalesce(sum(sales), 0)::BIGINT AS total_sales, avg(sales) AS average_sales,
    count(*) FILTER (sales > 900) AS n_top, count(*) FILTER (sales > 500 AND sales <= 900) AS n_mid,
    count(*) FILTER (sales <= 500) AS n_low
FROM entries GROUP BY product
