-- Each category's ten best items with their share of its net sales.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), totals AS (
    SELECT dept, class, subclass, sku, item, coalesce(sum(netsales), 0) AS net FROM classed GROUP BY ALL
)
SELECT
    dept, class, subclass, (row_number() OVER (category ORDER BY net DESC, sku, item))::INT AS rank, sku, item,
    net::DOUBLE AS netsales, net / nullif(sum(net) OVER category, 0) * 100 + 0 AS share_pct
FROM totals
WINDOW category AS (PARTITION BY dept, class, subclass)
QUALIFY rank <= 10
