"""cellar: keyed tables and sparse column-family tables on Spark.

The library keeps two kinds of stores with plain DataFrame jobs:

* a keyed ``users`` table changed by ordered inserts, updates and deletes
  (from a typed change log or from a raw HTTP-style request log), and
* a sparse column-family table ``customer_activity`` (row key, then
  ``family:qualifier`` cells) fed by cell puts, cell deletes and CSV exports,
  read through a flat relational view and the reports built on it, with
  write-history analytics, a per-batch change feed, estimates (distinct
  customers, frequent products, time quantiles) and customer models.

Every operator takes and returns DataFrames; jobs that write tables take
their output folders as arguments.
"""

__version__ = "0.1.0"
