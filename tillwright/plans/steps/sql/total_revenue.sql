-- The revenue of all till lines.
SELECT coalesce(sum(price * quantity), 0)::DOUBLE AS total_revenue FROM till_lines
