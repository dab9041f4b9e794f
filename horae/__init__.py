"""horae: hourly readings cleaning, statistics and profiling on Apache Spark.

The package is a library of DataFrame-to-DataFrame functions:

* ``horae.functions``  column expressions (time rounding, label tests, parsing)
* ``horae.operators``  cleaning, hourly statistics and joins, profiles,
  intervals, distribution fits, text metrics
* ``horae.sources`` / ``horae.sinks``  CSV, JDBC and file readers and writers
* ``horae.plans``      end-to-end jobs and queries over a folder of tables
* ``horae.streaming``  the same jobs over growing inputs

Functions used inside pandas UDFs are pickled by value, so executors do not
need the package installed; clusters may still ship it with ``--py-files``.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
