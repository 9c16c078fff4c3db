"""airshed: air-quality time-series analytics on Spark.

Bronze hourly readings and a daily history export are cleaned into silver
Parquet, staged, and combined into daily AQI and pollutant marts with rolling
means and health categories, guarded by data-quality checks. Every step is a
DataFrame function; query-level jobs live in :mod:`airshed.plans`.
"""

__version__ = "0.1.0"
