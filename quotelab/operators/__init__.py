"""DataFrame operators: quotes, profiling, sampling, rolling windows,
summaries, dashboard statistics, regimes, data quality and reports."""
