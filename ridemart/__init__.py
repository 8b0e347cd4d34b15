"""ridemart: a bike-share warehouse and analytics library on Spark DataFrames.

Raw exports of riders, stations, trips and payments are landed, typed into a
star schema with a generated calendar, and summarised into reports. All work is
expressed with Spark's DataFrame API so that Catalyst plans it and the cluster
runs it; see `ridemart.queries` for the runnable entry points.
"""

__version__ = "0.1.0"
