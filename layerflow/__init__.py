"""layerflow: incremental, layered data pipelines on Apache Spark.

Raw JSON from a paged feed is landed in dated folders (bronze), parsed,
audited, hashed, cleaned, validated and deduplicated into a curated table
(silver) by insert-only merges, and summarised into aggregate tables (gold),
with quarantine and ingestion-metric tables kept alongside.  Every operator is
a plain function over DataFrames or Structured Streaming queries.
"""

__version__ = "0.1.0"
