"""cropwatch: crop-storage gas forecasting and nozzle design search on Apache Spark.

The library turns raw storage-sensor logs into cleaned readings, daily features,
exponential gas trends and spoilage crossing days; trains and validates tree
ensembles per storage session; ranks stored models across facilities; and runs a
Gaussian-process design search over tables of simulated nozzle experiments.

Every operator is a function from Spark DataFrames to Spark DataFrames.  The
``plans`` package composes them into the jobs a data team runs, and the
``streaming`` package keeps the incremental variants current.
"""

__all__ = ["config"]
