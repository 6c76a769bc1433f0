"""Jobs over a folder of Parquet tables: each reads the tables it needs, runs
operators, and returns its result as a DataFrame."""
