"""drivewise: reliability analytics for fleets of disk drives on Spark.

A fleet operator collects one SMART reading per drive per day.  This library
profiles that drive-day panel, collapses it to one labelled row per drive and
runs the failed-versus-healthy statistics, all as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- reading the drive-day table, the model catalog and the
  attribute dictionary, from Parquet or from folders of daily CSV files.
* ``functions`` -- column-level helpers (rounding, feature discovery, the
  normal tail probability).
* ``operators`` -- DataFrame in, DataFrame out building blocks: profiling,
  data-quality checks, the snapshot collapse, rank statistics, correlation,
  quantiles, the classification check and survival curves.
* ``plans``     -- end-to-end jobs that chain operators (exploration,
  snapshot, statistics, curated ingest, Parquet export, report tables).
* ``streaming`` -- Structured Streaming forms of the ingest and the running
  summaries, plus the incremental snapshot refresh.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
