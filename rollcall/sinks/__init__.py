"""Sinks for folders, Cassandra tables and MongoDB collections, with a common interface."""
