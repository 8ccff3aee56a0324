-- The all-time category summary after all restatements.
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
)
SELECT
    dept, class, subclass,
    coalesce(sum(netsales), 0)::DOUBLE AS dtc_netsales, coalesce(sum(netsales_ly), 0)::DOUBLE AS dtc_netsales_ly,
    coalesce(sum(demand_units), 0)::BIGINT AS dtc_demand, count(DISTINCT sku) AS sku_count
FROM merged WHERE class IS NOT NULL AND subclass IS NOT NULL GROUP BY ALL
