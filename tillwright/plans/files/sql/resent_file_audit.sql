-- The files whose bytes equal those of an earlier delivery.
WITH files AS (
    SELECT 'workbook' AS source, workbook_id AS file_id, received_at, content FROM revenue_workbooks
    UNION ALL
    SELECT 'csv', file_id, received_at, encode(content) FROM sales_csv_files
)
SELECT
    source, file_id, first_value(file_id) OVER (copies ORDER BY received_at, file_id) AS original_id,
    count(*) OVER copies AS group_size, octet_length(content) AS n_bytes
FROM files WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY source, content)
QUALIFY file_id <> original_id
