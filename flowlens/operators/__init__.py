"""DataFrame-to-DataFrame operators: ingest, profiling, time series, monitoring,
feature preparation, evaluation and drift."""
