-- How many SKUs went from each tier to each tier, per week.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), calendar AS (
    SELECT week_end, row_number() OVER by_date AS week_no, lag(week_end) OVER by_date AS prior_week
    FROM (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL)
    WINDOW by_date AS (ORDER BY week_end)
), sku_weeks AS (
    SELECT sku, week_end, coalesce(sum(netsales), 0) AS netsales
    FROM clean WHERE week_end IS NOT NULL GROUP BY ALL
), tiers AS (
    SELECT
        sku, week_no,
        if(netsales > 900, 'Top Seller', if(netsales > 500, 'Mid Performer', 'Low Performer')) AS tier
    FROM sku_weeks JOIN calendar USING (week_end)
), earlier_tiers AS (
    SELECT sku, week_no + 1 AS week_no, tier AS earlier_tier FROM tiers
)
SELECT week_end, coalesce(earlier_tier, 'Absent') AS from_tier, coalesce(tier, 'Absent') AS to_tier, count(*) AS n_skus
FROM (SELECT * FROM tiers FULL JOIN earlier_tiers USING (sku, week_no)) JOIN calendar USING (week_no)
WHERE week_no > 1 GROUP BY ALL
