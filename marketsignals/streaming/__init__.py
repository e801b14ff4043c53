"""Structured Streaming jobs: the daily sentiment table and the prediction log
kept current as landed rows arrive."""
