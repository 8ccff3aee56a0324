-- All-time category totals, with demand in dollars.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), totals AS (
    SELECT
        dept, class, subclass,
        coalesce(sum(netsales), 0) AS net, coalesce(sum(netsales_ly), 0) AS ly,
        coalesce(sum(demand_usd), 0) AS demand, count(DISTINCT sku) AS sku_count
    FROM classed GROUP BY ALL
)
SELECT
    dept, class, subclass,
    net::DOUBLE AS dtc_netsales, ly::DOUBLE AS dtc_netsales_ly, demand::DOUBLE AS dtc_demand, sku_count
FROM totals
