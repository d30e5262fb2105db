"""Training-data operators: cleaning, filtering, de-duplicating and packing text.

Each module holds one operator with a general interface (DataFrames or columns
in, real spans, files, classes or scores out) and one function of
``(spark, root)`` that applies it to a whole corpus table. Nothing else in the
library imports this subpackage.
"""
