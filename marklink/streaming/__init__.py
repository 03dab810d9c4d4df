"""Continuously maintained seller table and hourly loan counts, with an upsert sink."""
