"""Column expressions that use only built-in Spark functions and run in the JVM.

Building an expression takes many JVM calls, so expressions that depend only on names are cached.
"""
