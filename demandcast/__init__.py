"""demandcast: profile, clean, enrich and forecast daily demand counts on Spark.

Every public function takes and returns Spark DataFrames (or Columns), so the
pieces compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster. See README.md for the module map.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
