"""Cleaning and analysis of a public register of government contracts, on Spark.

Subpackages:

* ``functions`` - column expressions (dates, contractor lists, name keys).
* ``sources``   - reading and writing register tables, landed pages, reloads.
* ``operators`` - DataFrame-to-DataFrame operators: normalization, name merging,
  corrections, anomaly scores, share reports and profiles.
* ``plans``     - whole jobs composed from operators (cleaning, reports, reviews).
* ``streaming`` - Structured Streaming versions of landing, reloads and running totals.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
