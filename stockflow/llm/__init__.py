"""Operators for preparing language-model training data with Spark.

Each module holds one operator and the job that applies it to a table set.
Nothing else in the library imports this subpackage.
"""
