"""Readers and writers: CSV and JSON inputs, warehouse tables (paths,
catalog tables or JDBC)."""
