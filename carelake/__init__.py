"""carelake: a PySpark engine that consolidates hospital clinical and billing
records into bronze, silver and gold tables.

The package is organised by role:

* ``sources``   -- readers for raw tables, files, the ingest list and the audit log
* ``sinks``     -- writers for landing batches, dated datasets and control tables
* ``functions`` -- column expressions (keys, hashes, dates, money, registry JSON)
* ``operators`` -- generic DataFrame operators (dedupe, load strategies, lookups)
* ``plans``     -- the domain jobs: bronze, silver, gold, registry, quality, reports
* ``streaming`` -- Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
