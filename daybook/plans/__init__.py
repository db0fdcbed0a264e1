"""Report tables, texts, chart data, bundles, publishing and the daily jobs."""
