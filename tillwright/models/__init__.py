"""Models fitted to the weekly data: demand indexes, elasticities, forecasts and classifiers.

They take the cleaned rows (``clean``) and follow the conventions of ``plans.weekly``.
"""
