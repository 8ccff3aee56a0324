-- The latest and the prior week with the shape of their rows.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
), prior_week AS (
    SELECT max(week_end) AS week_end FROM clean WHERE week_end < (SELECT week_end FROM latest)
)
SELECT period, week_end, (SELECT count(*) FROM clean WHERE clean.week_end = weeks.week_end) AS n_rows, 13 AS n_cols
FROM (SELECT 'latest' AS period, week_end FROM latest UNION ALL SELECT 'prior', week_end FROM prior_week) AS weeks
