"""Readers and writers: named tables, the JSON codec, the lake layers and JDBC dimensions."""
