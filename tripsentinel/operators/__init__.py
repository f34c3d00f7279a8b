"""DataFrame-in, DataFrame-out operators: cleaning, profiling, hourly
aggregation, bands, nearest neighbours, outlier factor, isolation forest and
trend forecasting."""
