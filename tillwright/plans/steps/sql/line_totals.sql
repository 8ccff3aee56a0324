-- Every till line with its price times quantity.
SELECT *, (price * quantity)::DOUBLE AS total FROM till_lines
