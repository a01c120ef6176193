"""Predefined queries: each takes ``(spark, source, config)`` and returns a DataFrame.

Queries only wire inputs to the operators, analyses and jobs in other packages. Any output that a
job writes goes to a new directory under ``spark.checkpoint.dir``; call the job directly to choose
the output location.
"""
