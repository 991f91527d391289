"""outletlens: load, clean and report on a restaurant chain's export feeds with Spark.

The package turns folders of exported files (orders, ingredient usage, deliveries, kitchen
timings and stock counts) into typed tables, and computes punctuality, packing-time,
material-usage, stock and data-freshness reports from them as Spark DataFrames.
"""

__version__ = "0.1.0"
