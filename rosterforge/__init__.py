"""Consolidate benefit eligibility files from multiple vendors into one auditable member table."""

import sys

from pyspark import cloudpickle

from rosterforge.config import EligibilityPolicy, FeedConfig, FeedSpec, Run

__all__ = ["EligibilityPolicy", "FeedConfig", "FeedSpec", "Run"]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
