"""Jobs over a data folder: each takes a SparkSession and the folder that
holds the input tables, and returns a DataFrame. `reference_sql` states
the exact results of many of them in plain SQL for testing."""
