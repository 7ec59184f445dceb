"""Generic DataFrame operators with no retail-specific logic.

Each operator stays correct and distributes its work across the cluster under heavy key skew.
"""
