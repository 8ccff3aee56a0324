"""Reports on the weekly sales table, which has roughly one row per SKU and week.

All reports share these conventions. Their cleaned input is the result of ``cleaning.clean_weekly``.
Rows are not deduplicated, and strings are compared exactly. A *category* is a non-null dept, class
and subclass. The *reporting weeks* are the distinct week end dates in the cleaned data, so the
prior week is the second most recent regardless of any gap, and is the same for every category.
"""
