-- Category weeks more than five median deviations from the median of the 13 before.
WITH clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), classed AS (
    SELECT * FROM clean WHERE class IS NOT NULL AND subclass IS NOT NULL
), weekly AS (
    SELECT *, row_number() OVER (PARTITION BY dept, class, subclass ORDER BY week_end) AS place
    FROM (
        SELECT dept, class, subclass, week_end, coalesce(sum(netsales), 0) AS net
        FROM classed WHERE week_end IS NOT NULL GROUP BY ALL
    )
), history AS (
    SELECT
        dept, class, subclass, a.week_end, a.net, b.net AS earlier,
        quantile_disc(b.net, 0.5) OVER (PARTITION BY dept, class, subclass, a.week_end) AS baseline
    FROM weekly a JOIN weekly b USING (dept, class, subclass)
    WHERE a.place > 13 AND a.place - b.place BETWEEN 1 AND 13
), judged AS (
    SELECT dept, class, subclass, week_end, net, baseline, quantile_disc(abs(earlier - baseline), 0.5) AS spread
    FROM history GROUP BY ALL
)
SELECT
    dept, class, subclass, week_end, net::DOUBLE AS netsales, baseline::DOUBLE AS baseline, spread::DOUBLE AS spread,
    if(net > judged.baseline, 'high', 'low') AS direction
FROM judged WHERE abs(net - judged.baseline) > 5 * judged.spread
