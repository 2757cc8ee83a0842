"""riskframes: commodity market-risk and margin analytics as PySpark DataFrame jobs.

Subpackages: ``functions`` (column helpers), ``sources`` (feed readers and
published tables), ``operators`` (DataFrame → DataFrame analytics),
``streaming`` (restartable incremental jobs) and ``plans`` (runnable jobs and
the scheduled refresh).
"""
