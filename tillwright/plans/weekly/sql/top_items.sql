-- The ten items with the highest net sales over all weeks.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), totals AS (
    SELECT sku, item, coalesce(sum(netsales), 0) AS net
    FROM clean GROUP BY ALL
)
SELECT sku, item, net::DOUBLE AS netsales FROM totals ORDER BY net DESC, sku, item LIMIT 10
