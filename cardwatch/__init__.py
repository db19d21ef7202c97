"""Card payment risk scoring on Spark.

The package loads cardholders and labelled payment history into keyed
payment stores, trains a class-weighted random forest on the stores, and
scores a stream of JSON payment messages with the newest model pair.

Subpackages:

* ``functions``  column expressions (dates, age, distance, JSON)
* ``sources``    table readers, the message topic, keyed stores and the run store
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the jobs and the folder-level reports built from them
* ``streaming``  Structured Streaming queries over the message topic
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
