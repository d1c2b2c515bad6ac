"""fleetspark: vehicle GPS and weather analytics on Spark.

Raw position reports become travel segments (elapsed time, distance, speed),
segments meet hourly weather, and daily statistics per vehicle and line are
published into a versioned keyed-cell store and summarised for reporting.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["session", "schemas"]
