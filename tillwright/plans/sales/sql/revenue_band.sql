-- Each product's monthly revenue and its band.
WITH months AS (
    SELECT product, date_trunc('month', sold_at)::DATE AS month, coalesce(sum(price * quantity), 0) AS amount
    FROM till_lines WHERE product IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
)
SELECT
    product, month, amount::DOUBLE AS revenue,
    CASE WHEN amount > 1000 THEN 'High' WHEN amount > 500 THEN 'Medium' ELSE 'Low' END AS band
FROM months
