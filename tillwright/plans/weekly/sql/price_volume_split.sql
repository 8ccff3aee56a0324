-- Each week's change in demand dollars as a volume and a price index.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), calendar AS (
    SELECT week_end, row_number() OVER by_date AS week_no, lag(week_end) OVER by_date AS prior_week
    FROM (SELECT DISTINCT week_end FROM clean WHERE week_end IS NOT NULL)
    WINDOW by_date AS (ORDER BY week_end)
), cells AS (
    SELECT dept, class, subclass, sku, week_end, sum(demand_usd) AS usd, sum(demand_units) AS units
    FROM classed GROUP BY ALL HAVING usd > 0 AND units > 0
), prior_cells AS (
    SELECT dept, class, subclass, sku, week_end AS prior_week, usd AS prior_usd, units AS prior_units FROM cells
)
SELECT
    dept, class, subclass, week_end, count(*) AS n_skus,
    sum(prior_usd)::DOUBLE AS demand_prior, sum(usd)::DOUBLE AS demand_now,
    sum(units * prior_usd::DOUBLE / prior_units) AS demand_at_prior_prices,
    demand_at_prior_prices / demand_prior AS volume_index, demand_now / demand_at_prior_prices AS price_index
FROM cells JOIN calendar USING (week_end) JOIN prior_cells USING (dept, class, subclass, sku, prior_week)
GROUP BY dept, class, subclass, week_end
