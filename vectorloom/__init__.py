"""vectorloom: sentence embedding, bucket-index search and vector analytics on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark SQL,
MLlib and Structured Streaming. The jobs in :mod:`vectorloom.plans` read the raw
tables from a folder and chain the operators.
"""

DIM = 100
"""Number of components of word and sentence vectors."""

__all__ = ["DIM"]
