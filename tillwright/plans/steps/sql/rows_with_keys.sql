-- The rows with a dept, SKU and item.
SELECT * FROM weekly_revenue WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
