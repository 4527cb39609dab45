"""tabforge: tabular preparation, profiling and forecasting jobs on Apache Spark.

The package turns a retail sales feed and a passenger manifest into cleaned,
profiled and modelled tables. Every public function takes and returns lazy
``pyspark.sql.DataFrame`` objects; work runs on the cluster, and only small,
bounded statistics (a few scalars, category levels, model weights) ever reach
the driver.

Layout:

* ``sources``    -- table readers with declared schemas, CSV reader/writer.
* ``operators``  -- relational building blocks: joins, profiling aggregates,
                    distribution summaries, windows, sizing checks.
* ``functions``  -- column expressions: cleaning, dates, binning, encoding,
                    forecast post-processing.
* ``ml``         -- MLlib model fitting/scoring and batch network scoring.
* ``plans``      -- the end-to-end jobs, each a function of (spark, data_dir).
* ``streaming``  -- Structured Streaming jobs and their running totals.
"""

__version__ = "0.1.0"
