-- Net sales per category and year with a column per quarter.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
)
SELECT
    dept, class, subclass, year(week_end)::INT AS year,
    (sum(coalesce(netsales, 0)) FILTER (quarter(week_end) = 1))::DOUBLE AS q1,
    (sum(coalesce(netsales, 0)) FILTER (quarter(week_end) = 2))::DOUBLE AS q2,
    (sum(coalesce(netsales, 0)) FILTER (quarter(week_end) = 3))::DOUBLE AS q3,
    (sum(coalesce(netsales, 0)) FILTER (quarter(week_end) = 4))::DOUBLE AS q4,
    coalesce(sum(netsales), 0)::DOUBLE AS year_total
FROM classed WHERE week_end IS NOT NULL GROUP BY ALL
