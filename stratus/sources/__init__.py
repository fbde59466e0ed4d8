"""Reading and writing the pipeline's tables: Parquet warehouse folders,
CSV and JDBC exchange, and the remote weather service."""
