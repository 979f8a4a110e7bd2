"""End-to-end jobs.

Each public ``run_*`` function takes ``(spark, folder)``, reads the tables it
needs from ``folder`` (one ``<name>.parquet`` per table) and returns a
DataFrame.  The ``build_*`` functions hold the same logic over DataFrames,
for callers that bring their own inputs.
"""
