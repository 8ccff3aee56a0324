-- The name, type and completeness of each column, before and after cleaning.
WITH cells AS (
    UNPIVOT (
        SELECT dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL AS is_clean, COLUMNS(*) IS NOT NULL
        FROM weekly_revenue
    ) ON COLUMNS(* EXCLUDE (is_clean)) INTO NAME column_name VALUE is_present
), declared (position, column_name, data_type) AS (
    VALUES
        (1, 'row_id', 'bigint'), (2, 'dept', 'string'), (3, 'class', 'string'), (4, 'subclass', 'string'),
        (5, 'sku', 'string'), (6, 'item', 'string'), (7, 'week_start', 'date'), (8, 'week_end', 'date'),
        (9, 'netsales', 'decimal(18,4)'), (10, 'netsales_ly', 'decimal(18,4)'), (11, 'demand_usd', 'decimal(18,4)'),
        (12, 'demand_units', 'bigint'), (13, 'metrics', 'string'), (14, 'loaded_at', 'timestamp_ntz')
)
SELECT
    column_name, position, data_type, count(is_present) AS n_rows, count(*) FILTER (is_present) AS non_null,
    count(*) FILTER (is_clean) AS n_clean_rows, count(*) FILTER (is_clean AND is_present) AS non_null_clean
FROM declared LEFT JOIN cells USING (column_name) GROUP BY ALL
