"""End-to-end jobs over a data directory. Each is a function of ``(spark, data_dir)`` that returns its result.

A plan wires sources, operators and stores together, and never modifies its input. Plans that write
output take a ``target`` directory, which defaults to a location under ``spark.checkpoint.dir``. Streaming
plans replay the stored tables and write to new stores, each in a subdirectory of the target. When rerun
with the same target, they resume where they stopped. To run the same jobs continuously, list them as
sinks in a configuration file.

Unless a plan says otherwise:

* Every message and stored row is counted, including duplicates, tombstones and malformed records.
* Strings are compared exactly, and null forms its own group.
* Mean age is computed over all non-null ages, including implausible ones.
* A user is a non-null message key, and their messages are ordered by timestamp, partition and offset.
* Days and hours are in UTC.
"""
