"""Jobs bound to a data folder of Parquet tables, and the command line."""
