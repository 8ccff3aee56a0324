-- The week-over-week category report for every week.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), calendar AS (
    SELECT week_end, row_number() OVER by_date AS week_no, lag(week_end) OVER by_date AS prior_week
    FROM (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL)
    WINDOW by_date AS (ORDER BY week_end)
), totals AS (
    SELECT
        week_end, dept, class, subclass,
        coalesce(sum(netsales), 0) AS net, coalesce(sum(netsales_ly), 0) AS ly,
        coalesce(sum(demand_usd), 0) AS demand, count(DISTINCT sku) AS sku_count
    FROM classed GROUP BY ALL
), prior_totals AS (
    SELECT week_end AS prior_week, dept, class, subclass, net AS pw FROM totals
)
SELECT
    week_end, prior_week, dept, class, subclass,
    net::DOUBLE AS dtc_netsales, ly::DOUBLE AS dtc_netsales_ly, demand::DOUBLE AS dtc_demand, sku_count,
    (net - ly) / nullif(ly, 0) * 100 + 0 AS sales_yoy_pct,
    pw::DOUBLE AS dtc_netsales_pw, (net - pw) / nullif(pw, 0) * 100 + 0 AS wow_pct
FROM totals JOIN calendar USING (week_end) LEFT JOIN prior_totals USING (prior_week, dept, class, subclass)
