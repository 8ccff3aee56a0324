-- The rows with a dept, SKU and item, without the metrics column.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT * FROM clean
