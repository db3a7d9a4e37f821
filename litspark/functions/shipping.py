"""Ship Python task code with the job instead of requiring the package on every executor.

Spark pickles the functions that run inside tasks (pandas UDFs, ``mapInPandas``
and ``applyInPandas`` bodies).  Functions from an importable package are
normally pickled by reference, so executors would need the package installed.
Registering a module here pickles its functions by value instead, which keeps
the library usable with a plain ``spark-submit`` of the driver program.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
