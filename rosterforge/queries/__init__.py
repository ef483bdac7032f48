"""Predefined queries: each takes a session and a warehouse or folder of tables, and returns a DataFrame.

Queries that wrap a job run it against a new warehouse in the session's shared folder and return the stored
output.
"""
