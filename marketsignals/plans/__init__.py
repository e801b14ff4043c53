"""Composed jobs: each reads the landed tables under a data folder and returns a
DataFrame (and, where the job owns one, writes its table)."""
