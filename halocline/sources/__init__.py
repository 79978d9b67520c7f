"""Data sources and sinks: drop folders, NetCDF files, the Parquet warehouse and databases."""
