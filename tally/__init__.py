"""tally: game-score and text analytics as Spark DataFrame jobs.

The library is a set of ``DataFrame -> DataFrame`` operators (``tally.operators``),
Column-expression helpers (``tally.functions``), readers and writers
(``tally.sources``, ``tally.sinks``), Structured Streaming jobs
(``tally.streaming``) and end-to-end jobs that bind them to tables
(``tally.plans``).  Every operator is expressed with built-in Spark SQL
functions so that Catalyst can prune, push down and code-generate it; Python
runs inside tasks only where a job calls an external program or keeps custom
streaming state.
"""

__version__ = "0.1.0"
