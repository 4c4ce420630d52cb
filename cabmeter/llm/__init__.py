"""Training-data operators: cleaning, classifying, deduplicating, mixing and packing text.

Each module holds one operator with a general interface and the query that applies it to
a data folder.  Nothing else in the library imports this subpackage.
"""
