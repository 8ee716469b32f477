"""dockflow: bike-share trip and weather analytics on Spark DataFrames.

The library turns raw trip exports, docking-station lists and hourly weather and
rain reports into analysis tables: station activity per ten-minute bucket,
directional flows, hourly weather matched with rainfall, data-quality reports,
network statistics and models. Every job is a chain of DataFrame operations, so
Spark's optimizer plans the scans, shuffles and joins.

Subpackages:

* ``sources``   readers for the raw files and the stored tables
* ``functions`` column expressions (time parsing, buckets, numbers, distances)
* ``operators`` DataFrame-to-DataFrame building blocks, grouped by subject
* ``plans``     named queries over a folder of tables, and file-to-file jobs
* ``sinks``     Parquet writers and table maintenance (append, overwrite, merge)
* ``streaming`` Structured Streaming versions of the trip and weather jobs
"""

__version__ = "0.1.0"
