"""Data sinks: Parquet snapshots, warehouse tables and SQL databases."""
