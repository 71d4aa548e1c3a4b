"""Operators that turn crawled text into training data for language models.

Each module holds one operator with a general DataFrame interface and one job
``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
