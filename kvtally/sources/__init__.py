"""Reading stored tables, dump files and keyspaces, and generating seeded tables."""
