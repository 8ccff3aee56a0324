-- The all-time category report as text, rounded half to even in exact integer arithmetic.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), totals AS (
    SELECT
        dept, class, subclass, count(DISTINCT sku) AS sku_count,
        (coalesce(sum(netsales), 0) * 10000)::HUGEINT AS net, (coalesce(sum(netsales_ly), 0) * 10000)::HUGEINT AS ly
    FROM classed GROUP BY ALL
), fractions AS (
    SELECT
        *, unnest(['net', 'ly', 'yoy']) AS figure,
        unnest([net, ly, (net - ly) * 100 * sign(ly)]) AS top, unnest([10000, 10000, nullif(abs(ly), 0)]) AS bottom
    FROM totals
), shown AS (
    SELECT
        *, abs(top) // bottom AS whole, 2 * (abs(top) % bottom) AS twice_rest,
        twice_rest > bottom OR twice_rest = bottom AND whole % 2 = 1 AS goes_up,
        if(top < 0, '-', '') || format('{:,}', (whole + goes_up::INT)::BIGINT) AS text
    FROM fractions
)
SELECT
    dept, class, subclass,
    max(text) FILTER (figure = 'net') AS dtc_netsales, max(text) FILTER (figure = 'ly') AS dtc_netsales_ly,
    max(text) FILTER (figure = 'yoy') AS sales_yoy_pct, sku_count
FROM shown GROUP BY dept, class, subclass, sku_count
