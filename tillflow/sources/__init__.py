"""Sources: Parquet tables, the ERP endpoint fetcher, captured responses and JDBC."""
