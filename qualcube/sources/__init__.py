"""Readers and writers: landed CSV and Parquet tables, layer tables, versioned outputs,
metrics and CSV exports, and the shared work folder."""
