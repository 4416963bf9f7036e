"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame."""
