"""shelfwise: product-catalog and price-data jobs on Apache Spark.

Landed web pages, app-screen dumps and sheet exports become clean product,
option and price tables; catalogs are kept in sync by de-duplication, change
detection and upserts (batch or Structured Streaming); listed prices and shown
results are audited against their source of truth.

Every operator is a plain ``DataFrame -> DataFrame`` function over whole
tables.  ``shelfwise.jobs`` wires them to the stored tables by path.
"""

__version__ = "0.1.0"
