"""Support for running Python UDFs on executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module's functions to be pickled by value. They may use NumPy, pandas, Arrow and each other."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
