"""Built-in queries. Each takes a SparkSession and a source directory and returns a DataFrame.

No deployment is required. Reports are computed directly from the query log. Jobs that persist
tables write to a new location in the shared directory and return the rows read back from it.
"""
