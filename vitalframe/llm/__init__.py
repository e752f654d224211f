"""Operators of a training-data pipeline: search, quality, near duplicates, sharding, tokens, mixing, web text."""
