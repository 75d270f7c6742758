"""Writing results as text lines and tables as INSERT dumps."""
