"""Readers and writers at the edges: landed tables, record streams, JDBC, feeds."""
