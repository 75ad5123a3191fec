"""starmart: raw delimited files to a star-schema warehouse and its business measures, on Spark.

Subpackages:

* ``functions``  column expressions (cleaning, classification, ratios, labels)
* ``operators``  reusable DataFrame operators (filters, surrogate keys, lookups,
  hierarchy flattening, leaf detection, scoped aggregation)
* ``sources``    delivered-file decoding, ingestion, raw and star storage
* ``plans``      the health-insurance warehouse: staging, dimensions, facts,
  measures, reports and data-quality checks
* ``streaming``  incremental enrollment totals with Structured Streaming
"""

__version__ = "0.1.0"
