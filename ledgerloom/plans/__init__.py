"""Distributed query patterns that keep partitions balanced under data skew."""
