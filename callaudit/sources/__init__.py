"""Data sources and sinks: Parquet tables, landing files, spreadsheets and exports."""
