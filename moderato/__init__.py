"""moderato: per-video comment moderation on Apache Spark.

The library loads nested comment pages into a keyed comment table, exports
that table to a day-partitioned lake, trains a TF-IDF plus logistic-regression
classifier on labeled comments, and keeps per-video counts of clean, offensive
and hateful comments over tables and streams.

Subpackages:

* ``functions`` -- column expressions (text cleaning, URL and time parsing, flags)
* ``operators`` -- DataFrame to DataFrame transforms (threads, keys, counts, links)
* ``model``     -- feature stages, training, tuning and evaluation metrics
* ``sources``   -- readers and writers (JSON Lines, CSV, JDBC, lake, tables)
* ``plans``     -- composed jobs over a folder of input tables
* ``streaming`` -- Structured Streaming moderation and running counts
"""

__version__ = "0.1.0"
