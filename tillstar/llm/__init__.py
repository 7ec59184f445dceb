"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables. The rest of
the library does not depend on this package.
"""
