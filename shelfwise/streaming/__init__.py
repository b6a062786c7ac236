"""Structured Streaming jobs: ratings log, refresh on new ratings, running
counts, keyed upserts, watermarked windows, rating files and live scoring."""
