"""Ship Python task code by value.

Executors may not have this package installed. Modules whose functions run
inside Python workers (pandas UDFs, ``mapInPandas`` and ``applyInPandas``
bodies) register themselves here so that cloudpickle sends their code with the
task instead of an import reference.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
