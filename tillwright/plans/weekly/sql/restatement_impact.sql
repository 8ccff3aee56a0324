-- The category weeks whose net sales change once restatements are applied.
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
), both_sides AS (
    SELECT dept, class, subclass, week_end, netsales AS was, 0 AS becomes FROM clean
    UNION ALL
    SELECT dept, class, subclass, week_end, 0, netsales FROM merged
), totals AS (
    SELECT dept, class, subclass, week_end, coalesce(sum(was), 0) AS was, coalesce(sum(becomes), 0) AS becomes
    FROM both_sides WHERE class IS NOT NULL AND subclass IS NOT NULL AND week_end IS NOT NULL GROUP BY ALL
)
SELECT
    dept, class, subclass, week_end, was::DOUBLE AS netsales_before, becomes::DOUBLE AS netsales_after,
    (becomes - was)::DOUBLE AS difference, (becomes - was) / nullif(was, 0) * 100 AS change_pct
FROM totals WHERE was <> becomes
