-- Each SKU with the family of SKUs that it reaches through shared names.
WITH RECURSIVE clean AS (
    SELECT * EXCLUDE (metrics) FROM weekly_revenue
    WHERE dept IS NOT NULL AND sku IS NOT NULL AND item IS NOT NULL
), items AS (
    SELECT sku, item, sum(netsales) AS net FROM clean GROUP BY ALL
), reached AS (
    SELECT sku, sku AS other FROM items
    UNION
    SELECT reached.sku, b.sku FROM reached JOIN items a ON a.sku = reached.other JOIN items b ON b.item = a.item
), members AS (
    SELECT sku, min(other) AS family FROM reached GROUP BY sku
), families AS (
    SELECT
        family, count(DISTINCT sku) AS family_skus, count(DISTINCT item) AS family_names,
        coalesce(sum(net), 0)::DOUBLE AS family_netsales
    FROM items JOIN members USING (sku) GROUP BY family
)
SELECT * FROM members JOIN families USING (family)
