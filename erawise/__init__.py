"""Spark-native preparation, modelling and evaluation of era-grouped panel data.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``erawise.sources``   - reading and writing panel, live-round and prediction tables
* ``erawise.functions`` - ``Column`` expressions (normal scores, era arithmetic, text coercion)
* ``erawise.operators`` - preparation, ranking, scoring, profiling and live-round operators
* ``erawise.models``    - boosted-tree training, tuning and prediction on Spark ML
* ``erawise.plans``     - end-to-end jobs that read a folder of tables and return a result
* ``erawise.streaming`` - incremental landing and scoring of live rounds
"""

__version__ = "0.1.0"
