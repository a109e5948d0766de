"""Ordered grouping on Spark.

Group records by an integer, text or (year, month) key, list each group's
values in ascending order, and write one ``key<TAB>v1,v2,...`` line per group
in key order.  Everything is expressed with DataFrame operations so Catalyst
plans the shuffles and whole-stage code generation runs the parsing.

Layout:

* ``groupsort.functions``  column expressions (tokenizing, strict integers,
  value lists, UTF-16 sort keys, output folder names)
* ``groupsort.sources``    reading landed text and tables, writing results
* ``groupsort.operators``  ingest, validation, ordering and grouping steps
* ``groupsort.plans``      the end-to-end jobs built from those steps
* ``groupsort.streaming``  the continuous and incremental versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
