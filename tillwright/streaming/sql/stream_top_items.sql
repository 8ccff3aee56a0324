-- The ten best items of the latest week and of all time.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
), totals AS (
    SELECT 'all' AS scope, sku, item, coalesce(sum(netsales), 0) AS net FROM clean GROUP BY sku, item
    UNION ALL
    SELECT 'latest', sku, item, coalesce(sum(netsales), 0)
    FROM clean WHERE week_end = (SELECT week_end FROM latest) GROUP BY sku, item
)
SELECT
    scope, (row_number() OVER (PARTITION BY scope ORDER BY net DESC, sku, item))::INT AS rank,
    sku, item, net::DOUBLE AS netsales
FROM totals QUALIFY rank <= 10
