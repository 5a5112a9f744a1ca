"""tessera: elevation profiling, tiling, lookup and rendering as Spark jobs.

Packages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame steps), ``sources`` (tables, files and the tile table), ``plans``
(one job per query over a folder of tables) and ``streaming`` (continuous
versions of the jobs).
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None

if _cloudpickle is not None and hasattr(_cloudpickle, "register_pickle_by_value"):
    # Functions of this package that run inside tasks (image encoding, dense
    # expansion, void filling) travel with the task by value, so executors do
    # not need the package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
