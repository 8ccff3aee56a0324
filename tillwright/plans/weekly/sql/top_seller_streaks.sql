-- The unbroken runs of weeks in which a SKU sold more than 900.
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
), top_weeks AS (
    SELECT *, lag(week_no) OVER (PARTITION BY sku ORDER BY week_no) IS DISTINCT FROM week_no - 1 AS starts_run
    FROM sku_weeks JOIN calendar USING (week_end) WHERE netsales > 900
), runs AS (
    SELECT *, max(week_end) FILTER (starts_run) OVER (PARTITION BY sku ORDER BY week_no) AS first_week FROM top_weeks
)
SELECT
    sku, first_week, max(week_end) AS last_week, count(*) AS n_weeks, sum(netsales)::DOUBLE AS netsales,
    max(week_end) = (SELECT max(week_end) FROM calendar) AS is_current
FROM runs GROUP BY sku, first_week
