"""Writers: partitioned Parquet tables, CSV exports, JSON archives, JDBC."""
