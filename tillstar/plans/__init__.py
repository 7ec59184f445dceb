"""Batch jobs that populate the warehouse: clean, load, cast, deduplicate, validate and publish."""
