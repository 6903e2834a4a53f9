"""Data sources: message logs, landed responses, stored tables and table replay."""
