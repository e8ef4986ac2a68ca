"""Sources and sinks: Parquet inputs, landed CSV files, JDBC masters, the warehouse."""
