"""spendlens: customer and transaction analytics as composable Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - table readers, landed-line parsers, ingest, sinks and the table generator
* ``functions`` - column expressions (age labels, report number formats, hashed randomness)
* ``operators`` - joins, merges, de-duplication, ordering, profiling and sketches
* ``plans``     - the reports, their text renderings and runnable jobs over a table folder
* ``streaming`` - incremental versions of the ingest, upsert and report jobs

Every function takes and returns DataFrames (or Columns); nothing collects rows to the
driver, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
