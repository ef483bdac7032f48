"""Jobs that compose operators over stored tables. Every job is idempotent: reruns create no duplicates."""
