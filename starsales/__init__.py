"""Spark-native retail order analytics.

Turns delivered flat sales exports into a validated star schema of customers,
products and order lines, and reports on it: sales trends, margins, regions,
segments, top customers, discounts, shipping and losses, with z-score outliers,
growth rates and a one-record summary.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, with exact decimal arithmetic for money, so the same code runs on a
laptop or a cluster.  Sub-packages:

* ``functions`` -- column expressions shared by the operators (parsing, exact
  rounding, measures, z-scores).
* ``sources`` -- reading and writing the star, the CSV exports and the summary.
* ``operators`` -- the reports, statistics, modelling and data-quality checks.
* ``plans`` -- batch jobs that load, merge and refresh stored tables.
* ``streaming`` -- Structured Streaming jobs over landing export files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
