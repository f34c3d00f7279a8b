"""tripsentinel: anomaly analytics for trip event tables on Apache Spark.

The library reads trip tables (one row per metered trip), derives geographic
and time features as Spark column expressions, aggregates them into hourly
series, and runs three anomaly detectors as Spark jobs:

* an iterated local outlier factor over an exact distributed k-nearest-
  neighbour join (``operators.knn``, ``operators.lof``),
* an isolation forest trained and scored in parallel tree blocks
  (``operators.iforest``),
* a piecewise-linear trend forecaster with prediction bands
  (``operators.trend``, ``operators.bands``).

``plans.ensemble.AnomalyKit`` combines the detectors' verdicts into confident
(all agree) and complete (any flags) sets of anomalous trips.
"""

__version__ = "0.1.0"
