"""Jobs that write to a store: ingestion, full builds and incremental updates."""
