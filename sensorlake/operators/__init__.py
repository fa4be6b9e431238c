"""DataFrame-to-DataFrame operators: ingest, statistics, lateness, merges,
serving and reports.  Each works on batch and, where it is stateless, on
streaming DataFrames."""
