"""Dry runs that show the output of individual load steps without writing anything.

Use them to debug how a value was transformed, or to test a rule change against the full dataset
before applying it in a load.
"""
