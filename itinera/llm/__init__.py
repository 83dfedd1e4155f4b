"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator with a general interface, and a job taking
``(spark, tables_dir)`` that applies it to a whole table. Nothing else in the
library imports this subpackage.
"""
