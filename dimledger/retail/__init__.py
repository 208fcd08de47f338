"""Jobs for a retail chain that models its stores and prices as SCD Type 2 dimensions.

Every job takes a SparkSession and the input table directory, and returns a DataFrame with dates formatted
as yyyy-MM-dd strings. Jobs that write use their own database and never modify the inputs.

Each module has a companion `<module>_sql.py` with equivalent DuckDB reference queries for the tests.
"""
