"""Spark jobs that publish, store, summarize and audit a stream of user profiles."""
