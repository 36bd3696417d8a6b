"""Structured Streaming jobs: continuous history ingest, live daily totals and
the live leaderboard. Each keeps its progress in a checkpoint folder and
writes its tables idempotently, so a restart neither loses nor repeats input."""
