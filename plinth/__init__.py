"""plinth: tabular data preparation, feature building, model fitting and scoring as Spark DataFrame jobs.

The package is organised by what the code is:

* ``functions``  -- ``Column -> Column`` helpers (time parts, geometry, hashing, text).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (cleaning, windows, joins,
  statistics, encoding, splits, metrics, blending, graph tables, model fitting).
* ``sources``    -- readers and writers (Parquet tables, CSV, bounded rewrites, run logs).
* ``plans``      -- complete jobs over named tables; each takes ``(spark, data_dir)``.
* ``streaming``  -- incremental, restartable versions of jobs that score or merge files.
"""

__version__ = "0.1.0"
