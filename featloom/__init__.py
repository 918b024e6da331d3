"""featloom: point-in-time feature engineering, sparse encoding, time-series
preparation, ensembling and evaluation as Spark DataFrame jobs.

Layout:
  functions/  Column -> Column helpers (money decoding, seeded hashing, moments)
  operators/  reusable DataFrame -> DataFrame transforms (group statistics,
              global ordering, rolling windows, vocabularies, sparse samples)
  sources/    readers and writers (tables, delimited text, LibSVM, standoff,
              tagged text, example records, partitioned output)
  plans/      the registered jobs, one function per job taking (spark, data_dir)
  streaming/  Structured Streaming versions of the running aggregates
"""

__version__ = "0.1.0"
