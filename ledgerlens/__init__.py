"""ledgerlens: customer analytics over a retail invoice ledger, on Spark.

The library turns raw invoice lines into a cleaned analysis ledger, revenue
reports, data-quality profiles, recency/frequency/monetary (RFM) features with
exact quintile scores and rule-based segments, and k-means customer segments.
Every function takes and returns Spark DataFrames; nothing is collected to the
driver except bounded scalars (counts, a handful of centroids, split points).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so tasks run on workers without it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
