-- Each SKU in every reporting week from its first to its last.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), calendar AS (
    SELECT week_end, row_number() OVER by_date AS week_no, lag(week_end) OVER by_date AS prior_week
    FROM (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL)
    WINDOW by_date AS (ORDER BY week_end)
), reported AS (
    SELECT sku, week_end, arg_max(item, row_id) AS item, sum(netsales) AS net, sum(demand_units) AS units
    FROM clean WHERE week_end IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT sku, week_end
    FROM (SELECT sku, min(week_end) AS first_week, max(week_end) AS last_week FROM reported GROUP BY sku)
    JOIN calendar ON week_end BETWEEN first_week AND last_week
)
SELECT
    g.sku, g.week_end, item,
    if(g.week_end = r.week_end, coalesce(net, 0), 0)::DOUBLE AS netsales,
    if(g.week_end = r.week_end, coalesce(units, 0), 0)::BIGINT AS demand_units,
    g.week_end <> r.week_end AS is_filled
FROM grid g ASOF JOIN reported r ON g.sku = r.sku AND g.week_end >= r.week_end
