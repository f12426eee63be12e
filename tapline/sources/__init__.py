"""Sources and sinks: landed tables, API pages, raw records, JSON log, Parquet and CSV."""
