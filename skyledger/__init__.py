"""skyledger: weather-station data processing on Spark.

Landed JSON documents become typed readings and daily summaries; the
daily table is deduplicated, audited, repaired, exported and reported on;
temperature is forecast per station.  Everything is a DataFrame
transformation keyed by ``station_id`` so that one station or many
thousands run the same plan.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark sends Python
    UDFs to executors, so workers run them without the package installed
    (a cluster may still ship it with ``--py-files``)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
