"""Structured Streaming jobs: daily activity, dimension sync, change fan-out and
hourly page views, each resumable from its checkpoint."""
