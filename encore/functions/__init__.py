"""Column expressions shared by the operators."""

import sys


def ship_package_to_workers() -> None:
    """Pickle this package's Python functions by value for Python workers.

    Pandas UDFs and mapInPandas functions then run on executors that do not have the
    package installed (clusters may instead ship it with --py-files).
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["encore"])
