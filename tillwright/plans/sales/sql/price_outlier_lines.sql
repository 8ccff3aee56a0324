-- Lines priced more than three times above or below their product's median.
WITH priced AS (
    SELECT DISTINCT line_id, product, price, quantity FROM till_lines WHERE product IS NOT NULL AND price IS NOT NULL
), medians AS (
    SELECT product, median(price::DECIMAL(14, 3)) AS middle
    FROM priced GROUP BY product HAVING count(*) >= 5 AND middle > 0
)
SELECT priced.*, middle::DOUBLE AS median_price, ((price - middle) * quantity)::DOUBLE AS revenue_effect
FROM priced JOIN medians USING (product)
WHERE price > 3 * middle OR 3 * price < middle
