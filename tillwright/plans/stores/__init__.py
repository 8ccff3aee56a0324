"""Reports on weekly store submissions: product tallies and summary metrics."""
