"""Sources and sinks: raw tables, CSV exports, Parquet tables and shared storage."""
