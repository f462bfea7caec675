"""Readers that load files and Parquet tables into the schemas in `ledgerloom.schemas`."""
