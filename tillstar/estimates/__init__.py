"""Approximate queries that use sketches and hashes to avoid large shuffles."""
