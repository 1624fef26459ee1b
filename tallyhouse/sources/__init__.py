"""Reading and writing the shop's tables: Parquet, CSV folders and landed CSV lines."""
