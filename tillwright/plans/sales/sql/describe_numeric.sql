-- Exact summary statistics of price and quantity.
WITH numbers AS (
    SELECT unnest(['price', 'quantity']) AS column_name, unnest([price::DOUBLE, quantity::DOUBLE]) AS x FROM till_lines
)
SELECT
    column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('price'), ('quantity')) AS described (column_name) LEFT JOIN numbers USING (column_name)
GROUP BY column_name
