"""assayflow: Spark jobs that turn raw sample-tracking exports into validated tables.

Subpackages:

* ``functions`` - column expressions: missing-value tokens, measure and date parsing,
  status repair, header normalization.
* ``sources``   - CSV and Parquet readers and writers.
* ``operators`` - general DataFrame -> DataFrame building blocks: deduplication, key
  checks, joins, contract rules, profiles, histograms, search, isolation forest.
* ``plans``     - the sample-tracking jobs built from them: extraction, the merged table,
  the batch job, reports and delivery-feed analyses.
* ``streaming`` - Structured Streaming jobs over the result-delivery feed.
"""

__version__ = "0.1.0"
