"""estatefold: residential listing ETL and market reporting on Apache Spark.

The package turns raw listing feeds (CSV lines, positional JSON files or a
Parquet feed table) into a normalised listing model (city, agent, status,
property, listing) and a bridge model (address, mls, address_mls), and derives
market reports from them. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions: text normalisation, number parsing,
  case- and accent-insensitive keys, status encoding.
* ``sources``    readers and writers: feed tables, CSV lines and files,
  positional JSON, JDBC, and the versioned model store.
* ``operators``  DataFrame -> DataFrame steps: cleaning, first-wins
  deduplication, dense ids, model building, reports, quality checks.
* ``plans``      jobs over a data folder: each reads the tables it needs and
  returns a DataFrame.
* ``streaming``  Structured Streaming jobs over an arriving feed.
"""

__version__ = "0.1.0"
