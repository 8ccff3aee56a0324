-- The number of SKUs that each category has ever had.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
)
SELECT dept, class, subclass, count(DISTINCT sku) AS sku_count FROM classed GROUP BY ALL
