"""Readers: declared table schemas, JDBC, the landing zone and snapshot files."""
