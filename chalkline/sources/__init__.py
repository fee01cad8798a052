"""Data sources and sinks: Parquet directories, catalogs, databases and stored tables."""
