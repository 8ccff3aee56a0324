-- Lines, revenue and units per day of sale, with the late part of each.
WITH dated AS (
    SELECT DISTINCT *, received_at > sold_at + INTERVAL 24 HOUR AS is_late FROM till_lines WHERE sold_at IS NOT NULL
)
SELECT
    sold_at::DATE AS sale_date, count(*) AS n_lines,
    coalesce(sum(price * quantity), 0)::DOUBLE AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    count(*) FILTER (is_late) AS n_late, coalesce(sum(price * quantity) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM dated GROUP BY ALL
