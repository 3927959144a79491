"""ticklake: market tick data on Spark.

Reads raw exchange trade ticks for a whole market, validates and keys them by
symbol, aggregates them into tick, time, volume and dollar bars, computes price,
volume, order-flow, technical and time-of-day features as windowed DataFrame
operators, normalises them into model-ready state vectors, replays logged
trading actions into positions, costs, ledgers and episode statistics, and
profiles the results.

Every operator is a plain function ``DataFrame -> DataFrame`` keyed by
``symbol``; the modules are grouped as

* ``ticklake.sources``   -- readers and writers (tick files, bar and feature stores)
* ``ticklake.functions`` -- column expressions and the blocked window helpers
* ``ticklake.operators`` -- ticks, bars, features, normalisation, replay, profiling
* ``ticklake.plans``     -- runnable jobs and table-level queries ``(spark, data_dir)``
* ``ticklake.streaming`` -- incremental ingest and streaming minute bars
"""

__version__ = "0.1.0"
