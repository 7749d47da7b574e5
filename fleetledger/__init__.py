"""Spark jobs over the coordination data of a fleet of stream-processing clusters.

``operators`` contains DataFrame transformations. ``plans`` and ``streaming`` contain the runnable jobs, which read a
directory of tables, apply operators and write the results.
"""

__version__ = "0.1.0"
