"""Operators for preparing text corpora: filtering, de-duplication, tokenising and sharding."""
