"""Spark-native analytics for labelled police incident records.

The package profiles incident exports, decodes streamed JSON payloads, builds
text features from descriptions, trains and evaluates text classifiers,
clusters incident locations and tracks model quality per stream batch.

Layout:

- ``sources``: table readers with declared schemas, payload decoding, sinks.
- ``functions``: column expressions (date parsing, tokenizing, hashing, splits).
- ``operators``: DataFrame operators (profiling, ranking, features, models,
  evaluation, clustering).
- ``plans``: ready-made jobs; each takes ``(spark, tables_dir)`` and returns
  the result DataFrame.
- ``streaming``: Structured Streaming jobs over the payload stream.
"""

__version__ = "0.1.0"
