"""Sources and sinks: Parquet tables, delimited catalog files, JDBC queries and CSV datasets."""
