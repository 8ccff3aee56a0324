-- The sheet without its metrics column.
SELECT * EXCLUDE (metrics) FROM weekly_revenue
