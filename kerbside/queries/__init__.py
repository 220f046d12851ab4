"""Entry points for every job and analysis, called as ``query(spark, data_dir)`` on a folder of input tables.

Queries that write output use a new scratch folder and never modify their inputs. A ``..._SQL`` constant
next to a query holds the equivalent DuckDB SQL, which runs against views named after the tables.
"""
