"""Bookkeeping on Spark: balance reports, ledger imports and statement comparison."""

__version__ = "0.1.0"
