"""Table readers and writers for Parquet, JDBC databases and plain-text dumps."""
