"""orderlens: retail order analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  column expressions (calendar parts, money rounding, image headers)
* ``sources``    table loaders, declared schemas, file readers and writers
* ``operators``  reusable DataFrame operators (top-k, anti joins, layouts, matrices, sketches)
* ``plans``      the analytics themselves, as ``DataFrame -> DataFrame`` functions
* ``streaming``  Structured Streaming versions of the running reports
* ``catalog``    every job as ``job(spark, data_dir)`` over a folder of Parquet tables
"""

__version__ = "0.1.0"
