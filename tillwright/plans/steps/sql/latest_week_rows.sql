-- The clean rows of the latest week.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
)
SELECT * FROM clean WHERE week_end = (SELECT week_end FROM latest)
