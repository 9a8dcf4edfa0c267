"""Ready jobs over the event tables; each takes (spark, tables_folder) and returns a DataFrame."""
