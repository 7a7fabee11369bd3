"""Jobs of (spark, tables_dir) over a folder of tables, each returning a DataFrame."""
