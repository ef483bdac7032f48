"""Readers for vendor files, feed configuration and the input tables."""
