"""Table sources and sinks: Parquet directories, the warehouse and relational databases."""
