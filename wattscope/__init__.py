"""wattscope: occupancy analytics for half-hourly electricity meter readings on Spark.

The library turns a feed of meter readings into daily energy, activity flags, idle
streaks and a per-meter feature table, segments meters with k-means and trains a
classifier that separates primary residences from secondary or atypical ones.
Every step is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform`` and runs on any Spark cluster.
"""

from wattscope.config import FEATURES

__all__ = ["FEATURES"]
__version__ = "0.1.0"
