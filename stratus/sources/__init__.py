"""Readers and writers: Parquet inputs, landed JSON Lines, JDBC databases, HTTP fetch."""
