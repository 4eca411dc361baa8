"""Layered price-feed pipelines on Spark: topic -> bronze -> silver -> gold, plus downstream analytics."""

import sys

from pyspark import cloudpickle

from tickstrata.feed import Currency, Feed
from tickstrata.session import get_spark
from tickstrata.sources.warehouse import Warehouse

# Pickle the NumPy helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Currency", "Feed", "Warehouse", "get_spark"]
