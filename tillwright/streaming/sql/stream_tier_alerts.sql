-- The first line that takes a product's running weekly revenue into each higher tier.
WITH complete AS (
    SELECT DISTINCT *, sold_at::DATE + (6 - dayofweek(sold_at))::INT AS week_end
    FROM till_lines WHERE product IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND sold_at IS NOT NULL
), running AS (
    SELECT *, sum(price * quantity) OVER (PARTITION BY product, week_end ORDER BY sold_at, line_id) AS so_far
    FROM complete
), tiers (tier, cut_off) AS (
    VALUES ('Mid Performer', 500), ('Top Seller', 900)
)
SELECT product, week_end, tier, line_id, sold_at, so_far::DOUBLE AS running_revenue
FROM running JOIN tiers ON so_far > cut_off
QUALIFY row_number() OVER (PARTITION BY product, week_end, tier ORDER BY sold_at, line_id) = 1
