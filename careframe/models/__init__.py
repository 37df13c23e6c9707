"""Jobs that train Spark MLlib models on the extracts and score every row."""
