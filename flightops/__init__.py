"""Flight-cancellation analytics on Spark.

Composable DataFrame operators for exploring a flight table (cancellation rates by carrier,
year, week and route, missing-value profiles), preparing a class-balanced training set,
training and evaluating a boosted-tree cancellation classifier with MLlib, and scoring request
tables and streams with it.

Subpackages:

* ``functions``  column expressions (flight date, ISO week, departure hour, flight key, routes)
* ``sources``    table scans, prepared-CSV parsing and writing, catalog ingest
* ``operators``  DataFrame-to-DataFrame analysis and preparation operators
* ``model``      vocabulary, features, split, scaling, one-split and full boosted models, reports
* ``scoring``    request parsing, validation, scoring, responses and the prediction log
* ``streaming``  Structured Streaming versions of the rate, preparation and scoring jobs
* ``plans``      end-to-end jobs that read a folder of tables and return result DataFrames
"""

__version__ = "0.1.0"
