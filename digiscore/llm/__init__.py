"""Operators that prepare text for training language models.

Each module holds one operator and a report function ``(spark, root)`` that
applies it to the tables below ``root``. Nothing else in the library imports
this package.
"""
