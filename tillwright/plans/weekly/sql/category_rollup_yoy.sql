-- The latest week's totals at every level of the hierarchy, each as a share of its parent.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
), levels AS (
    SELECT
        3 - bit_count(grouping(dept, class, subclass)) AS depth, dept, class, subclass,
        coalesce(sum(netsales), 0) AS net, coalesce(sum(netsales_ly), 0) AS ly,
        coalesce(sum(demand_usd), 0) AS demand, count(DISTINCT sku) AS sku_count
    FROM classed WHERE week_end = (SELECT week_end FROM latest)
    GROUP BY ROLLUP (dept, class, subclass) HAVING count(*) > 0
)
SELECT
    ['total', 'dept', 'class', 'subclass'][depth + 1] AS level, dept, class, subclass,
    net::DOUBLE AS dtc_netsales, ly::DOUBLE AS dtc_netsales_ly, demand::DOUBLE AS dtc_demand, sku_count,
    (net - ly) / nullif(ly, 0) * 100 + 0 AS sales_yoy_pct,
    net / (
        SELECT nullif(parent.net, 0) FROM levels parent
        WHERE parent.depth = child.depth - 1
            AND coalesce(parent.dept = child.dept, true) AND coalesce(parent.class = child.class, true)
    ) * 100 + 0 AS parent_share_pct
FROM levels child
