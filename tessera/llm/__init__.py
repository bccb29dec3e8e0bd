"""Operators for preparing training text: filtering, deduplication, tokenising, scoring and sharding."""
