-- Rule counts, profit and mean sales by weather per store, each report counted once.
SELECT
    store_id, count(*) AS n_reports,
    count(*) FILTER (sales > 100) AS n_strong, count(*) FILTER (sales < 120) AS n_needs_review,
    count(*) FILTER (profit < 0) AS n_loss, count(*) FILTER (score < 70) AS n_failed,
    coalesce(sum(profit), 0)::BIGINT AS total_profit,
    avg(sales) FILTER (temperature > 75) AS warm_avg_sales, avg(sales) FILTER (temperature <= 75) AS cooler_avg_sales
FROM (SELECT DISTINCT * FROM store_weeks) WHERE store_id IS NOT NULL GROUP BY store_id
