"""Sources and sinks: delivered CSV files, the layered Parquet warehouse and JDBC databases."""
