-- Per category, the slope of log units on log price, both centred per SKU.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), points AS (
    SELECT
        dept, class, subclass, sku,
        ln(demand_usd / demand_units) - avg(ln(demand_usd / demand_units)) OVER same_sku AS x,
        ln(demand_units) - avg(ln(demand_units)) OVER same_sku AS y
    FROM classed WHERE demand_usd > 0 AND demand_units > 0
    WINDOW same_sku AS (PARTITION BY dept, class, subclass, sku)
)
SELECT
    dept, class, subclass, count(*) AS n_points, count(DISTINCT sku) AS n_skus,
    CASE
        WHEN sum(x * x) < 1e-9 THEN NULL WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0 ELSE sum(x * y) / sum(x * x)
    END AS elasticity
FROM points GROUP BY ALL
