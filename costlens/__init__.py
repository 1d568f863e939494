"""costlens: cloud cost analytics on Spark.

From a nested cost export and a cloud resource inventory, costlens
attributes spend to owners, environments, customers and services, builds
month-by-month retrospectives with totals and shares, measures unlabeled
spend, keeps an environment ownership registry up to date, produces flat
exports by time range and audits resources that lack an environment tag.

Every operator is a function from DataFrames to DataFrames built from Spark
built-ins, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans the shuffles.
"""

__version__ = "0.1.0"
