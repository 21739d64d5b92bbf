"""Batch entry points that run operators and write the results to the given locations."""
