"""tickwright: market price bars on Spark.

Decodes landed exchange and market-chart payloads into typed hourly
open/high/low/close/volume bars, loads them incrementally (in batch or as a
Structured Streaming job), and builds resampled bars, moving averages,
modelled market capitalisation and coin/equity alignments for any number of
series, using built-in DataFrame operations only.
"""

__version__ = "0.1.0"
