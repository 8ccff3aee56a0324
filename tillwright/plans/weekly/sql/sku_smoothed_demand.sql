-- Exponentially smoothed weekly units per SKU.
WITH RECURSIVE clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), weeks AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY week_end) AS place
    FROM (
        SELECT sku, week_end, coalesce(sum(demand_units), 0)::BIGINT AS demand_units
        FROM clean WHERE week_end IS NOT NULL GROUP BY ALL
    )
), smoothed AS (
    SELECT *, NULL::DOUBLE AS expected_units, demand_units::DOUBLE AS smoothed_units FROM weeks WHERE place = 1
    UNION ALL
    SELECT w.*, s.smoothed_units, 0.3::DOUBLE * w.demand_units + 0.7::DOUBLE * s.smoothed_units
    FROM smoothed s JOIN weeks w ON w.sku = s.sku AND w.place = s.place + 1
)
SELECT * EXCLUDE (place) FROM smoothed
