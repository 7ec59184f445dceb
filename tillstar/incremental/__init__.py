"""Jobs that incrementally apply a delivery to stored tables instead of reloading them.

The jobs are idempotent, and an interrupted update leaves the tables unchanged. Jobs that take a
data directory first initialize the target table from the raw extract if it does not yet exist in
the warehouse.
"""
