"""Long-running Structured Streaming jobs.

Each job takes streaming DataFrames and its stores and returns a ``DataStreamWriter``.
``runtime.start`` starts that writer with a checkpoint and a trigger.
"""
