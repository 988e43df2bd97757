"""seiscut: select, cut and deliver seismic waveforms from large miniSEED archives with Spark.

Sub-packages: ``sources`` (catalog, request log and archive readers),
``functions`` (time math, code patterns, the miniSEED codec), ``operators``
(DataFrame-to-DataFrame steps), ``plans`` (runnable jobs and writers) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
