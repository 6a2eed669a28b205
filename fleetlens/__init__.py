"""fleetlens: Spark-native analytics for shared-bike position histories.

The library turns polled vehicle positions into compact histories, trips and
parked periods, attaches road distances, filters implausible trips, publishes
pseudonymised trip files and computes fleet, time and spatial statistics.
Every operator is a ``DataFrame -> DataFrame`` function; the ``plans`` package
wires them into named jobs that read a folder of Parquet tables.
"""

__all__ = ["config", "session"]
