-- Each distinct performer sentence and how often it is written.
WITH entries AS (
    SELECT tally_id, store_id, week_end, entry.product AS product, entry.sales AS sales
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM product_tallies)
    WHERE entry.product IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY tally_id, entry.product)
)
SELECT
    translate(product, chr(13) || chr(10), '  ')
        || if(sales >= 500, ' is a top performer', ' is a low performer') AS line,
    count(*) AS copies
FROM entries WHERE sales IS NOT NULL GROUP BY ALL
