"""kvtally: exact factorial tables and per-table value counts over keyed integer
tables, written as Spark DataFrame jobs.

The library works on a keyspace of keyed integer tables: one number table and
a family of numbered tables, each holding ``(num_key, num_val)`` rows.  Its two
headline workloads are

* the factorial table: the exact ``n!`` (as decimal digits, of any length) of
  every distinct value of the number table, and
* value counts: how often each value occurs, counted separately in every table
  of the family, in a single aggregation.

Around them sit the jobs that feed and publish them: reading and writing INSERT
dump files, last-write-wins loading of a client write log (batch and
streaming), resetting a keyspace, and writing results as tuple text lines.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
