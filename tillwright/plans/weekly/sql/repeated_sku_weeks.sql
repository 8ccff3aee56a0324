-- SKU weeks with several rows, and their net sales with and without exact repeats.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), all_rows AS (
    SELECT sku, week_end, count(*) AS n_rows, coalesce(sum(netsales), 0)::DOUBLE AS netsales FROM clean GROUP BY ALL
), distinct_rows AS (
    SELECT sku, week_end, count(*) AS n_distinct, coalesce(sum(netsales), 0)::DOUBLE AS netsales_distinct
    FROM (SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM clean) GROUP BY ALL
)
SELECT sku, week_end, n_rows, n_distinct, netsales, netsales_distinct
FROM all_rows JOIN distinct_rows USING (sku, week_end) WHERE n_rows > 1
