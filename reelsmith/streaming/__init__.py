"""Restartable streaming jobs that keep target tables up to date.

Each job takes a stream, a target and :class:`~.runner.StreamOptions`, and returns its running query.
A micro-batch may be replayed after a failure, so every write is idempotent.
"""
