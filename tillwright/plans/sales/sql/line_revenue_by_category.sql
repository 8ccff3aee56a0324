-- Till lines by the category that their product had when it was sold.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), listings AS (
    SELECT * FROM classed WHERE week_end IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY item, week_end)
)
SELECT
    dept, class, subclass, count(*) AS n_lines,
    coalesce(sum(price * quantity), 0)::DOUBLE AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM till_lines ASOF LEFT JOIN listings ON product = item AND sold_at::DATE >= week_end
GROUP BY ALL
