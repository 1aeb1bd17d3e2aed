"""talentlake: a workforce-analytics warehouse on Spark.

RAW landing tables are loaded from staged CSV lines and JSON documents, a star
schema (CORE) is built from them with gap-free surrogate keys, and reporting
marts (MART) read RAW directly. Everything is expressed as DataFrame
transformations so that Catalyst plans the joins, aggregations and scans.

Layout:

* ``sources``   - reading RAW tables and the file stages (CSV lines, JSON files)
* ``functions`` - column expressions (rounding, bands, dates, masking, variants)
* ``operators`` - reusable relational building blocks (surrogate keys, top-1,
  multiset change feeds)
* ``plans``     - the warehouse jobs: loads, star schema, marts, audits
* ``streaming`` - file pipes, change-feed consumers and continuously
  maintained marts
* ``jobs``      - one ``(spark, tables_dir)`` entry per report or job
"""

__version__ = "0.1.0"
