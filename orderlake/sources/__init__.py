"""Readers and writers at the edges of the lakehouse: landing drops, bronze
snapshots, stored tables, keyed merges, the order topic and JDBC targets."""
