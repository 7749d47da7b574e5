"""Table sources and sinks: Parquet folders, a day-partitioned archive and relational databases."""
