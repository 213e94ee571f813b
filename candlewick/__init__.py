"""candlewick: market bar analytics on Spark.

Ingests minute price bars from vendor files and quote feeds, keeps a bar
store current, resamples and aligns symbols, builds features and
forward-looking labels, cuts training sequences, fits MLlib models and turns
logged model scores into ranked, evaluated trading signals.

Every operator is a ``DataFrame -> DataFrame`` function over a long bar table
``(symbol, ts, open, high, low, close, volume)``; the modules under
``candlewick.plans`` compose them into ready-made jobs that read a folder of
Parquet tables.
"""

__version__ = "0.1.0"
