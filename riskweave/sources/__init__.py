"""Sources and sinks: Parquet tables, CSV folders and exported CSV files."""
