"""Sources and sinks: input tables, CSV deliveries, topics, Parquet tables, the model registry and the run log."""
