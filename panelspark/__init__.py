"""panelspark: daily per-location report processing on Apache Spark.

The package is organised by role:

* ``functions`` – column expressions (day parsing, guarded rates, fills).
* ``operators`` – ``DataFrame -> DataFrame`` steps (cleaning, running totals,
  merges, quality reports, analyses, encryption, forecasting, clustering).
* ``sources`` – readers and writers (CSV, Parquet, named and versioned tables).
* ``plans`` – batch jobs and table-folder bindings that compose the steps.
* ``streaming`` – Structured Streaming ingestion of report drop files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "schema"]
