"""ridecast: hourly rental-demand analytics on Spark.

The package ingests an hourly rental feed, keeps a table of current
station-hours, profiles demand by calendar and weather, builds model
features, trains and scores MLlib regressors, and evaluates stored
forecasts. Everything runs as Spark DataFrame jobs; see README.md.
"""

__version__ = "0.1.0"
