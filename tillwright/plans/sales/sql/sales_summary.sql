-- Revenue and units per product, highest revenue first.
WITH totals AS (
    SELECT product, coalesce(sum(price * quantity), 0) AS amount, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM till_lines WHERE product IS NOT NULL GROUP BY product
)
SELECT product, amount::DOUBLE AS revenue, units AS units_sold FROM totals ORDER BY amount DESC, product
