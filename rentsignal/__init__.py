"""rentsignal: rental-listing features and interest prediction on Spark.

The package turns listing tables into a fixed 35-slot feature row, fits the
state those features need (amenity vocabulary, neighbourhood clusters,
manager and building encodings), rebalances classes and trains, evaluates,
saves and applies a random-forest classifier.  Everything runs as Spark
DataFrame jobs; only bounded state (20 tags, 20 centres, a forest, scalar
metrics) ever reaches the Spark driver.

Layout:

* ``functions``  column expressions (labels, tags, rooms, text, dates, draws)
* ``operators``  DataFrame operators (tags, encoders, geo, sampling, model)
* ``sources``    table readers, column-file JSON, LibSVM, artifacts, merges
* ``plans``      end-to-end jobs over a data folder
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
