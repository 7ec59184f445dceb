"""Column functions. Each takes and returns a ``Column`` and runs entirely inside the JVM.

They never raise on malformed input, whether or not ANSI mode is enabled: unparseable values
become null.
"""
