"""Sources and sinks: Parquet tables, CSV files and uploaded CSV lines."""
