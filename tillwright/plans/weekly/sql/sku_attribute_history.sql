-- Each SKU's successive names and categories.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), taken AS (
    SELECT *, [item, dept, class, subclass] AS state FROM clean WHERE week_end IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sku, week_end)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY week_end) AS is_start FROM taken
), versions AS (
    SELECT sku, version, item, dept, class, subclass, min(week_end) AS valid_from, count(*) AS n_weeks
    FROM (SELECT *, (sum(is_start::INT) OVER (PARTITION BY sku ORDER BY week_end))::INT AS version FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (n_weeks), lead(valid_from) OVER (PARTITION BY sku ORDER BY version) AS valid_to, n_weeks
FROM versions
