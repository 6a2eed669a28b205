"""Column expressions: geometry, calendar keys, rounding and summaries."""
