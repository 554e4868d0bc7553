"""martlens: marketplace analytics on Spark.

Loads the nine raw marketplace exports (orders, items, customers, products,
sellers, payments, reviews, zip geolocation, category translation), builds a
star-schema warehouse, and computes the customer, product, logistics, revenue
and payment analyses and dashboard measures on top of it, all as Spark
DataFrame plans.

Layout:
  sources/    reading, staging, cleaning and writing tables
  functions/  reusable column expressions (rounding, day counts, date keys)
  operators/  distributed building blocks (global ranking, tiles, latest row,
              data quality profiles)
  plans/      the warehouse build, the analyses and the scheduled jobs
  streaming/  incremental versions of the order, review and sales feeds
"""

__version__ = "0.1.0"
