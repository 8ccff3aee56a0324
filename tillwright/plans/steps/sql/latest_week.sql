-- The latest reporting week.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT max(week_end) AS latest_week FROM clean
