-- SKU weeks whose stated last-year sales differ from those recorded 364 days earlier.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), weeks AS (
    SELECT sku, week_end, coalesce(sum(netsales), 0) AS net, coalesce(sum(netsales_ly), 0) AS ly FROM clean GROUP BY ALL
)
SELECT a.sku, a.week_end, a.ly::DOUBLE AS stated_ly, b.net::DOUBLE AS actual_ly, (a.ly - b.net)::DOUBLE AS difference
FROM weeks a JOIN weeks b ON a.sku = b.sku AND a.week_end - 364 = b.week_end
WHERE a.ly <> b.net
