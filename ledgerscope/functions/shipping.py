"""Ship Python code used inside Spark tasks by value.

Pandas UDFs and grouped-map functions are pickled on the driver and run in Python workers. Registering their
module for by-value pickling sends the code itself, so workers need not have this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
