"""Reports on sales lines, each with a ``product``, a unit ``price`` and a ``quantity`` (negative for returns).

Product names are matched exactly. Rows that share a ``line_id`` are duplicate deliveries of the same line;
a report counts every row unless it states that it deduplicates them.
"""
