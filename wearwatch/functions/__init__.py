"""Builders of Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

A SQL string of any size reaches the JVM in a single call, which keeps plan construction fast across 21 sensors.
"""
