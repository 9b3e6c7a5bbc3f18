"""Customer segmentation and reward assignment on Spark.

The package turns travel-booking sessions, users, flights and hotel stays into an
active-user cohort, a cleaned session table, per-user behavioural features,
k-means segments, one reward perk per user and per-segment persona reports.

Layout:

* ``sources``   - declared schemas, table readers, CSV and raw-feed parsing
* ``functions`` - Column builders and reusable statistics (exact quantiles)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - the named analyses, each a function of (spark, data_dir)
* ``streaming`` - incremental loads of the session feed and streaming cohorts
"""

__version__ = "0.1.0"
