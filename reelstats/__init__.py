"""reelstats: movie popularity and top-rated rankings on Spark.

Reads a movie catalogue and rating events (Parquet tables, CSV files or
catalog tables), counts and averages ratings per movie id or per title,
reports data-quality issues, exports ordered tab-separated results, and keeps
the rankings current from streams or yearly batches. Every step is a Spark
DataFrame or SQL job; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
