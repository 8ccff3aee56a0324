-- The sign of each row's net sales in words.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
)
SELECT row_id, ['Negative', 'Zero', 'Positive'][sign(netsales)::INT + 2] AS netsales_sign FROM clean
