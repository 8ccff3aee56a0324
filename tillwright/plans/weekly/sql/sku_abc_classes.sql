-- All SKUs ranked by net sales and classed by cumulative share.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), ranked AS (
    SELECT
        sku, net, row_number() OVER (ORDER BY net DESC, sku) AS rank,
        sum(net) OVER (ORDER BY net DESC, sku) AS running, sum(greatest(net, 0)) OVER () AS whole
    FROM (SELECT sku, coalesce(sum(netsales), 0) AS net FROM clean GROUP BY sku)
)
SELECT
    sku, net::DOUBLE AS netsales, rank, CASE WHEN net > 0 THEN running / whole * 100 END AS cumulative_pct,
    CASE
        WHEN net > 0 AND (running - net) * 100 < whole * 80 THEN 'A'
        WHEN net > 0 AND (running - net) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
