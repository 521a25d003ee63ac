"""Jobs over the data folder: each takes (spark, folder, **parameters) and returns a DataFrame."""
