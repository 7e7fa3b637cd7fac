"""fleetcast: resource-metric analytics for fleets of virtual machines and pods on Spark.

The library reads collector metric files and a machine utilisation trace, turns them into
clean regular time series, decomposes and forecasts every host, and converts forecast or
observed peaks into capacity recommendations. Every step takes and returns DataFrames.
"""

__all__ = ["catalog", "session"]
