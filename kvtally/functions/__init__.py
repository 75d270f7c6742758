"""Column functions: exact factorials and the text forms of results."""
