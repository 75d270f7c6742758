"""The write log applied as a Structured Streaming job."""
