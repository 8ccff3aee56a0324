"""Column expressions: sums and ratios, labels, display formats, dates and text."""
