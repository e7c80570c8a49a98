"""quarry: data preparation and analysis jobs expressed as Spark DataFrame plans.

Subpackages:

- ``sources``   readers and writers with declared schemas (Parquet, text layouts, CSV).
- ``functions`` column-expression builders (text cleaning, seeded hashing, array maths).
- ``operators`` reusable DataFrame -> DataFrame operators (ranking, sampling, joins,
  profiling, encoding, metrics, similarity search, clustering, images).
- ``plans``     the named jobs: each takes ``(spark, root)`` where ``root`` is a folder of
  Parquet tables and returns a DataFrame.
"""

__version__ = "0.1.0"
