-- Per load day, the rows and net sales that are dropped, unclassed or reported.
WITH judged AS (
    SELECT
        *, loaded_at::DATE AS load_date,
        CASE
            WHEN dept IS NULL OR sku IS NULL OR item IS NULL THEN 'dropped'
            WHEN class IS NULL OR subclass IS NULL THEN 'unclassed'
            ELSE 'reported'
        END AS fate
    FROM weekly_revenue
)
SELECT
    load_date,
    count(*) FILTER (fate = 'dropped') AS n_dropped,
    count(*) FILTER (fate = 'unclassed') AS n_unclassed,
    count(*) FILTER (fate = 'reported') AS n_reported,
    coalesce(sum(netsales) FILTER (fate = 'dropped'), 0)::DOUBLE AS netsales_dropped,
    coalesce(sum(netsales) FILTER (fate = 'unclassed'), 0)::DOUBLE AS netsales_unclassed,
    coalesce(sum(netsales) FILTER (fate = 'reported'), 0)::DOUBLE AS netsales_reported,
    count(*) FILTER (fate <> 'dropped' AND week_end IS NULL) AS n_undated,
    count(*) FILTER (fate <> 'dropped' AND week_end <> week_start + 6) AS n_bad_range,
    count(*) FILTER (fate <> 'dropped' AND load_date > week_end + 7) AS n_late
FROM judged GROUP BY load_date
