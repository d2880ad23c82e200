"""Hospital data sources: table schemas, CSV exports, incremental loads, Parquet directories and catalogs."""
