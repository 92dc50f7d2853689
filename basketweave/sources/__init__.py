"""Sources and sinks: Parquet tables, text formats and incrementally updated tables."""
