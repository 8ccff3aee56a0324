-- The latest week's categories with their net sales in both weeks.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
), prior_week AS (
    SELECT max(week_end) AS week_end FROM clean WHERE week_end < (SELECT week_end FROM latest)
), totals AS (
    SELECT dept, class, subclass, coalesce(sum(netsales), 0) AS net
    FROM classed WHERE week_end = (SELECT week_end FROM latest) GROUP BY ALL
), prior_totals AS (
    SELECT dept, class, subclass, coalesce(sum(netsales), 0) AS pw
    FROM classed WHERE week_end = (SELECT week_end FROM prior_week) GROUP BY ALL
)
SELECT dept, class, subclass, net::DOUBLE AS dtc_netsales, pw::DOUBLE AS dtc_netsales_pw
FROM totals LEFT JOIN prior_totals USING (dept, class, subclass)
