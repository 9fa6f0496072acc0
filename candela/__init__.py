"""candela: market candle (OHLCV) analytics on Spark.

Candles for many ``(symbol, interval)`` series live in one long DataFrame. The
library turns landed exchange data into typed candles, computes technical
indicators with window functions, labels large forward moves, prepares
chronological train/validation/test splits, trains per-series tree ensembles,
votes their predictions into signals and evaluates them, in batch and on
streams.

Subpackages:

* ``sources``   - readers and writers: landed klines, exchange payloads, stage
  CSV lines, signal requests, the watchlist, partitioned table sinks.
* ``functions`` - column-level helpers: strict decimal parsing, guarded
  rolling aggregates, the exponential-moving-average scan.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: indicators,
  labels, dataset preparation, voting, metrics, data quality, models.
* ``plans``     - end-to-end jobs over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
