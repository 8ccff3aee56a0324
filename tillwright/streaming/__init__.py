"""Materialized reports that are updated incrementally as data arrives.

These reports accept arbitrarily late data, so no rows are dropped by a watermark. State is kept
in ``Store`` tables, where old months add no processing cost until a late row affects them. Results
are independent of arrival order, batch sizes and restarts.
"""
