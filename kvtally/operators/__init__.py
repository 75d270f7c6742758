"""DataFrame operators: the number table, per-table aggregates, the write log, sketches."""
