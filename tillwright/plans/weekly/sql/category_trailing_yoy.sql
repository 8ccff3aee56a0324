-- Trailing 4-week, 13-week and year-to-date net sales against last year.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), weekly AS (
    SELECT dept, class, subclass, week_end, coalesce(sum(netsales), 0) AS net, coalesce(sum(netsales_ly), 0) AS ly
    FROM classed WHERE week_end IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT
        dept, class, subclass, a.week_end,
        sum(b.net) FILTER (a.week_end - b.week_end < 28) AS net_4w,
        sum(b.ly) FILTER (a.week_end - b.week_end < 28) AS ly_4w,
        sum(b.net) FILTER (a.week_end - b.week_end < 91) AS net_13w,
        sum(b.ly) FILTER (a.week_end - b.week_end < 91) AS ly_13w,
        sum(b.net) FILTER (year(a.week_end) = year(b.week_end)) AS net_ytd,
        sum(b.ly) FILTER (year(a.week_end) = year(b.week_end)) AS ly_ytd
    FROM weekly a JOIN weekly b USING (dept, class, subclass)
    WHERE b.week_end <= a.week_end GROUP BY ALL
)
SELECT
    dept, class, subclass, week_end,
    net_4w::DOUBLE AS netsales_4w, net_13w::DOUBLE AS netsales_13w, net_ytd::DOUBLE AS netsales_ytd,
    (net_4w - ly_4w) / nullif(ly_4w, 0) * 100 + 0 AS yoy_4w_pct,
    (net_13w - ly_13w) / nullif(ly_13w, 0) * 100 + 0 AS yoy_13w_pct,
    (net_ytd - ly_ytd) / nullif(ly_ytd, 0) * 100 + 0 AS yoy_ytd_pct
FROM spans
