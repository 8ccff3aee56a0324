-- Each product's revenue.
SELECT product, coalesce(sum(price * quantity), 0)::DOUBLE AS total
FROM till_lines WHERE product IS NOT NULL GROUP BY product
