"""touchline: football match-event analytics on Apache Spark.

The package turns provider event files into per-player season tables, ranks
players against their positional peers and publishes one JSON profile per
player with a searchable index. In these jobs Python runs only for small
per-player helpers (Unicode folding, document rendering, named-file writes).
"""

__version__ = "0.1.0"


def _ship_udfs_by_value() -> None:
    """Pickle this package's UDF code by value, so Python workers need not
    have the package installed (it can still be shipped with --py-files)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_udfs_by_value()
