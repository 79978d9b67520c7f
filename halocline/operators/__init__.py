"""Reusable ``DataFrame -> DataFrame`` transformations that take key columns as arguments and never read tables by name."""
