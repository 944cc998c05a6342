"""roadwatch: traffic analytics over vehicle position reports, on Spark.

From tables, text files or streams of position reports the package computes
speeding fines, average-speed fines over a monitored stretch of road, and
stopped-vehicle alerts. Every job is a DataFrame plan: filters, groupings,
windows and keyed state that Spark distributes and optimizes.
"""

__version__ = "0.1.0"
