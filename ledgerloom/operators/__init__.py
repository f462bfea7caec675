"""Bookkeeping logic implemented as DataFrame transformations."""
