"""Structured Streaming jobs over the vacancy feed as its files arrive."""
