-- Exact price statistics per product.
WITH prices AS (
    SELECT product, price::DOUBLE AS x, count(*) OVER (PARTITION BY product, price) AS copies
    FROM till_lines WHERE product IS NOT NULL AND price IS NOT NULL
)
SELECT
    product, count(*) AS n_prices, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_price,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_price, first(x ORDER BY copies DESC, x) AS usual_price
FROM prices GROUP BY product
