"""Ready-made jobs: each reads a folder of tables and returns a DataFrame.

Every job is a function ``(spark, folder, **parameters) -> DataFrame`` that
composes the operators; the defaults are the settings the jobs were designed
around (30-minute bars, a 48-bar horizon, 2% thresholds).
"""
