"""tablelearn: machine learning on Spark DataFrames.

Fits and applies linear and logistic models, nearest-neighbour joins, tree
ensembles, support vector machines, clustering and dimensionality reduction.
All work that grows with the row count runs on Spark executors; the driver
only holds bounded model state (a d x d matrix, k centroids, a node table,
a level list).

Layout:
  functions/  Column expressions: vector checks, distances, kernels, features.
  operators/  Estimators and scorers built from DataFrame operations.
  sources/    Table readers, the observation ingest, forest importers and
              model persistence.
  plans/      Ready-made jobs over a folder of input tables.
  streaming/  Structured Streaming versions of the ingest and scorers.
"""

__version__ = "0.1.0"
