"""matchday: Spark jobs that turn a messy player-by-fixture archive and a live
availability feed into audited, point-in-time tables for modelling who plays.

The library is a set of plain ``DataFrame -> DataFrame`` operators
(``matchday.operators``), column expressions (``matchday.functions``),
readers and writers (``matchday.sources``), structured-streaming jobs
(``matchday.streaming``) and the staged archive job that composes them
(``matchday.plans``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
