"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that publish output take an optional ``out_dir`` for their warehouse. It defaults to a new
subdirectory of the session's shared directory.
"""
