"""Complete jobs over the event tables; each takes (spark, data_dir) and returns a DataFrame."""
