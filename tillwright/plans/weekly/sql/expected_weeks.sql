-- Seven-day weeks stepping back from the latest.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), steps AS (
    SELECT unnest(generate_series(0, (latest - earliest) // 7)) AS weeks_back, latest
    FROM (SELECT min(week_end) AS earliest, max(week_end) AS latest FROM clean)
), expected AS (
    SELECT weeks_back, latest - 7 * weeks_back::INT - 6 AS week_start, latest - 7 * weeks_back::INT AS week_end
    FROM steps
)
SELECT * FROM expected
