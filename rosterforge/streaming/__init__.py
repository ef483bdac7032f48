"""Streaming jobs that maintain tables incrementally.

Vendor files can arrive weeks late and retried rows after any delay, so no job uses a watermark or drops late data.
Each job produces the same table regardless of arrival order, batch size or number of restarts.
"""
