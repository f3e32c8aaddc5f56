"""Writers for Parquet datasets, tables with atomic partition overwrite, and delimited text."""
