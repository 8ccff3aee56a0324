-- The ten SKUs that gained most and the ten that lost most since the prior week.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), latest AS (
    SELECT max(week_end) AS week_end FROM clean
), prior_week AS (
    SELECT max(week_end) AS week_end FROM clean WHERE week_end < (SELECT week_end FROM latest)
), totals AS (
    SELECT
        sku,
        coalesce(sum(netsales) FILTER (week_end = (SELECT week_end FROM prior_week)), 0) AS pw,
        coalesce(sum(netsales) FILTER (week_end = (SELECT week_end FROM latest)), 0) AS net
    FROM clean GROUP BY sku
)
SELECT
    if(net > pw, 'gain', 'loss') AS direction,
    (row_number() OVER (PARTITION BY net > pw ORDER BY abs(net - pw) DESC, sku))::INT AS rank,
    sku, pw::DOUBLE AS netsales_prior, net::DOUBLE AS netsales_latest, (net - pw)::DOUBLE AS difference,
    (net - pw) / nullif(pw, 0) * 100 AS wow_pct
FROM totals WHERE net <> pw
QUALIFY rank <= 10
