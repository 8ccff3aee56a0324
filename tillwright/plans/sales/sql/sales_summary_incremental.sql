-- Lines, revenue and units per product and month, each line counted once.
SELECT
    product, date_trunc('month', sold_at)::DATE AS month, count(*) AS n_lines,
    coalesce(sum(price * quantity), 0)::DOUBLE AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM till_lines) WHERE product IS NOT NULL GROUP BY ALL
