-- The week-over-week category report after all restatements.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), winners AS (
    SELECT * EXCLUDE (metrics) FROM weekly_restatements
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL AND week_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, week_end ORDER BY loaded_at DESC, restatement_id DESC) = 1
), merged AS (
    SELECT 'original' AS origin, row_id AS source_id, * EXCLUDE (row_id, loaded_at)
    FROM clean ANTI JOIN winners USING (sku, week_end)
    UNION ALL
    SELECT
        if(EXISTS (SELECT 1 FROM clean c WHERE c.sku = w.sku AND c.week_end = w.week_end), 'replaced', 'added'),
        * EXCLUDE (loaded_at)
    FROM winners w
), classed AS (
    SELECT * FROM merged WHERE class IS NOT NULL AND subclass IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM merged
), prior_week AS (
    SELECT max(week_end) AS week_end FROM merged WHERE week_end < (SELECT week_end FROM latest)
), totals AS (
    SELECT
        dept, class, subclass,
        coalesce(sum(netsales), 0) AS net, coalesce(sum(netsales_ly), 0) AS ly,
        coalesce(sum(demand_usd), 0) AS demand, count(DISTINCT sku) AS sku_count
    FROM classed WHERE week_end = (SELECT week_end FROM latest) GROUP BY ALL
), prior_totals AS (
    SELECT dept, class, subclass, coalesce(sum(netsales), 0) AS pw
    FROM classed WHERE week_end = (SELECT week_end FROM prior_week) GROUP BY ALL
)
SELECT
    dept, class, subclass,
    net::DOUBLE AS dtc_netsales, ly::DOUBLE AS dtc_netsales_ly, demand::DOUBLE AS dtc_demand, sku_count,
    (net - ly) / nullif(ly, 0) * 100 + 0 AS sales_yoy_pct,
    pw::DOUBLE AS dtc_netsales_pw, (net - pw) / nullif(pw, 0) * 100 + 0 AS wow_pct
FROM totals LEFT JOIN prior_totals USING (dept, class, subclass)
ORDER BY net DESC, dept, class, subclass
