-- Every week's top ten with each item's rank the week before.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), calendar AS (
    SELECT week_end, row_number() OVER by_date AS week_no, lag(week_end) OVER by_date AS prior_week
    FROM (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL)
    WINDOW by_date AS (ORDER BY week_end)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_end ORDER BY net DESC, sku, item) AS place
    FROM (SELECT week_end, sku, item, coalesce(sum(netsales), 0) AS net FROM clean GROUP BY ALL)
    JOIN calendar USING (week_end)
), prior_ranks AS (
    SELECT week_end AS prior_week, sku, item, place AS prior_rank FROM ranked
)
SELECT
    week_end, place::INT AS rank, sku, item, net::DOUBLE AS netsales, prior_rank,
    row_number() OVER (PARTITION BY sku, item ORDER BY week_end) AS weeks_in_top
FROM ranked LEFT JOIN prior_ranks USING (prior_week, sku, item)
WHERE place <= 10
