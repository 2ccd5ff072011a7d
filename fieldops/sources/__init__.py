"""Readers and writers: Parquet tables, delimited text, workbooks and GeoJSON."""
