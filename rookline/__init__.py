"""rookline: Spark-native analytics over large archives of chess games.

Monthly PGN archives are split into game records, their header tags are
encoded into a typed, dataset-partitioned ``games`` store, and the store
answers questions about openings, ratings and results, draws uniform
samples, and trains and applies an outcome model. Every step is a Spark
job over DataFrames; nothing passes whole through the Spark driver.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's code with Python tasks by value.

    Executors then run the library's Arrow-batch functions without the
    package being installed on them.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
