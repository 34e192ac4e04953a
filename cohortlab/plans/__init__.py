"""Built-in queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Each `*_sql` module holds DuckDB reference queries for the corresponding PySpark module. The tests
compare the results of the two.
"""
