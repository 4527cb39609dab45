"""Column expressions: cleaning, dates, binning, encoding and forecast post-processing."""
