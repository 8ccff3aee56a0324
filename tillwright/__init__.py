"""Retail sales reporting on Apache Spark.

``sources`` reads and writes files and tables, ``functions`` provides column expressions,
``operators`` provides domain-agnostic DataFrame transformations, and ``plans``, ``models``
and ``streaming`` combine these into reports, forecasts and continuously updated tables.
"""

__version__ = "0.2.0"
