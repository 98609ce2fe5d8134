"""ledgerflow: Spark jobs over a health-insurer open-data service.

The package turns the raw material of an open-data portal (fetched listing
pages, downloaded archives, CSV lines, page tables cut from procedure-list
documents) into validated tables, and ranks insurers by medical-hospital
claims expense.

Layout:

* ``functions`` -- column expressions (text cleaning, pattern matching, URL
  and path helpers) that stay inside Spark's generated code.
* ``sources`` -- readers and writers: tables, byte-exact file sinks,
  versioned tables with atomic replacement.
* ``operators`` -- DataFrame to DataFrame building blocks.
* ``plans`` -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
