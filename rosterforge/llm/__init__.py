"""Operators that prepare a text corpus for training language models.

Each takes `documents` with a `text` column, plus an integer `doc_id` if it compares documents. Unless
documented otherwise, operators treat null text as empty, process text of any length without truncation,
and return one row per input row, so empty input yields empty output and duplicate rows are preserved.
"""
