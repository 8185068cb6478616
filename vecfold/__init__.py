"""vecfold: exact k-nearest-neighbour classification and bisecting k-means on Spark.

The library works on tables of numeric vectors that arrive as raw delimited text
lines.  Every job is a Spark DataFrame plan:

* ``vecfold.sources`` reads and validates raw line tables, quarantines bad lines,
  merges daily loads and writes results (centres, history, prediction files).
* ``vecfold.functions`` holds column builders: distances, sampling keys, reports.
* ``vecfold.operators`` holds table-level operators: blocked exact kNN top-k,
  votes, accuracy, cluster assignment and statistics, sampling, positional ids.
* ``vecfold.plans`` composes them into whole jobs (kNN evaluation, local and
  global bisecting k-means, data-quality reports).
* ``vecfold.streaming`` runs the ingest, probe classification and running
  cluster statistics as Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
