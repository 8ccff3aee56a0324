-- The rows and columns left after cleaning.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT count(*) AS n_rows, 13 AS n_cols FROM clean
