"""Lightweight models with training and inference implemented as Spark aggregations and joins."""
