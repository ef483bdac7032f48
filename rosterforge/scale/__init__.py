"""Utilities that distribute work evenly across the cluster when data is skewed.

Placeholder members, a dominant employer and retried loads all create hot keys. Operators use these functions
instead of a plain window or join wherever group size depends on the data.
"""
