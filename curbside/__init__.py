"""curbside: a PySpark engine for city parking data.

It lands three open-data feeds (meter inventory, meter occupancy and parking
citations) as Parquet, types and cleans them, models them as a star schema of
seven dimensions and two facts, and answers enforcement and occupancy questions.
Every step is a DataFrame function, so Catalyst plans each job as a whole and the
same code runs on a laptop or on a large cluster.

Layout:

* ``functions``  column expressions shared by many steps (parsing, keys, geometry)
* ``sources``    readers: landed feeds, the paged API, the CSV export, the catalog
* ``sinks``      writers: bronze landing, silver and staging tables, databases
* ``operators``  reusable relational building blocks (cleaning, latest-row
                 selection, skew-safe sequence scans, as-of lookups, graphs)
* ``plans``      the star schema and the reports built on it
* ``streaming``  incremental and streaming variants of the batch jobs
* ``jobs``       ready-made jobs of ``(spark, data_dir)`` that read the landed
                 feeds from ``data_dir`` and return a DataFrame
"""

__version__ = "0.1.0"
