"""Preparing text for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables.  Intermediate tables are written below
``spark.checkpoint.dir``, so a lost executor never takes earlier work with it.
"""
