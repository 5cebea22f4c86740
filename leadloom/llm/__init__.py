"""Operators that prepare text corpora for training language models.

Each module holds one operator over the ``documents`` table (``pages`` for the
web archives) with its own interface, and the job ``name(spark, data_dir)``
that applies it to a folder of landed tables.
"""
