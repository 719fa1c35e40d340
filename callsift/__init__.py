"""callsift: unsupervised detection of abnormal method calls on Spark.

The library learns, per calling context, what normal payloads look like
(which fields appear, which characters they hold, how long and how large
their values are), turns every call into a vector of deviations from that
profile, ranks the vectors with an exact distributed Local Outlier Factor,
names the argument and field that made an outlier suspicious, and measures
detection quality against labels.

Every operator is a plain function from DataFrames to DataFrames, so batch
jobs and Structured Streaming micro-batches share one implementation.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Let Python workers run this package's UDFs without installing it.

    Functions of this package are pickled by value, so executors only need
    PySpark itself, whatever the path of the driver process.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
