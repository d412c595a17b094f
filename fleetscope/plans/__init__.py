"""Runnable jobs: each takes ``(spark, root)``, reads the telemetry tables
under ``root`` and runs one operator with its default arguments.

Time windows default to the end of the observed period, which is the newest
snapshot end time in the calendar (a single scalar aggregate over the
smallest fact table). Callers that run on a schedule pass ``as_of``
explicitly to the operators instead.
"""
