"""Data sources and sinks: source tables, staging, the data lake, the target table and a database."""
