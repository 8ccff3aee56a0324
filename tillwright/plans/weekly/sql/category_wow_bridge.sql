-- Each category's weekly change split by new, lost and continuing SKUs.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
), prior_week AS (
    SELECT max(week_end) AS week_end FROM clean WHERE week_end < (SELECT week_end FROM latest)
), latest_skus AS (
    SELECT dept, class, subclass, sku, coalesce(sum(netsales), 0) AS net
    FROM classed WHERE week_end = (SELECT week_end FROM latest) GROUP BY ALL
), prior_skus AS (
    SELECT dept, class, subclass, sku, coalesce(sum(netsales), 0) AS pw
    FROM classed WHERE week_end = (SELECT week_end FROM prior_week) GROUP BY ALL
)
SELECT
    dept, class, subclass,
    count(*) FILTER (pw IS NULL) AS n_new, count(*) FILTER (net IS NULL) AS n_lost, count(net - pw) AS n_continuing,
    coalesce(sum(pw), 0)::DOUBLE AS netsales_prior,
    coalesce(sum(net) FILTER (pw IS NULL), 0)::DOUBLE AS new_sales,
    coalesce(sum(pw) FILTER (net IS NULL), 0)::DOUBLE AS lost_sales,
    coalesce(sum(net - pw), 0)::DOUBLE AS continuing_change,
    coalesce(sum(net), 0)::DOUBLE AS netsales_latest
FROM latest_skus FULL JOIN prior_skus USING (dept, class, subclass, sku)
GROUP BY ALL
