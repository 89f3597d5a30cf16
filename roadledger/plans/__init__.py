"""Batch jobs, grouped by subject.

Each job takes a SparkSession and a `TableSource` and returns a DataFrame. Jobs that can be
expressed in SQL have a `.sql` file of the same name next to the code. It holds a simple DuckDB
reference query, which the tests compare with the job's output.
"""
