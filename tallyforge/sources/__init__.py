"""Table I/O: Parquet, CSV, numbered batches and the shared workspace directory."""
