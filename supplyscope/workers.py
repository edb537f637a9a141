"""Make functions that run inside Python workers self-contained.

Code passed to ``applyInPandas`` / ``mapInPandas`` is pickled on the Spark
driver. Registering a module here makes its functions travel by value, so
executors need NumPy and pandas but not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread_over_cores(df):
    """Repartition ``df`` only when it has fewer partitions than the cluster has cores.

    CPU-heavy Python stages (tree sampling, scoring) should use every core; on
    a cluster, input splits already outnumber cores and nothing is shuffled.
    """
    cores = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
