-- The products with at least a thousandth of all units sold.
WITH totals AS (
    SELECT product, sum(quantity) AS units FROM till_lines WHERE product IS NOT NULL AND quantity > 0 GROUP BY product
)
SELECT product, units::BIGINT AS units_estimate, (sum(units) OVER ())::BIGINT AS total_units
FROM totals QUALIFY units * 1000 >= total_units
