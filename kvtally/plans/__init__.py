"""Queries over stored tables and the jobs that write, with their expected SQL."""
