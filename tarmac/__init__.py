"""tarmac: airline on-time delay analytics on Spark.

The library turns delivered on-time flight records into a clean, typed
flight table, profiles delays per hour, per value and per aircraft,
builds categorical and scaled model features, trains a random-forest
regressor for arrival delay, scores departed flights and reports error
metrics.  Every step is a DataFrame -> DataFrame function, so Catalyst
plans the work and the same code runs on a laptop and on a cluster.

Sub-packages:

* ``tarmac.functions`` - column expressions (number parsing, clock hours).
* ``tarmac.sources``   - table readers, CSV files and delivered feed lines.
* ``tarmac.operators`` - cleaning, profiling, history, features, model.
* ``tarmac.plans``     - end-to-end jobs that read tables and land results.
* ``tarmac.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
