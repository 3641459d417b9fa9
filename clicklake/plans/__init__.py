"""Composite jobs (silver hour, gold day and hour, backfill, catalog) and table-level query entry points."""
