-- Unit price and the share of demand that became net sales, per category and month.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), months AS (
    SELECT
        dept, class, subclass, date_trunc('month', week_end)::DATE AS month,
        sum(netsales) AS net, sum(demand_usd) AS usd, sum(demand_units)::BIGINT AS units
    FROM classed
    WHERE week_end IS NOT NULL AND netsales IS NOT NULL AND demand_usd IS NOT NULL AND demand_units IS NOT NULL
    GROUP BY ALL
), depts AS (
    SELECT dept, month, sum(net) / nullif(sum(usd), 0) * 100 + 0 AS dept_conversion_pct FROM months GROUP BY ALL
)
SELECT
    dept, class, subclass, month, net::DOUBLE AS netsales, usd::DOUBLE AS demand_usd, units AS demand_units,
    usd / nullif(units, 0) + 0 AS unit_price, net / nullif(usd, 0) * 100 + 0 AS conversion_pct, dept_conversion_pct
FROM months JOIN depts USING (dept, month)
