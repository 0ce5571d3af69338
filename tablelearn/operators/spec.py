"""Model specifications: uniform, tunable front ends to the estimators.

A specification holds the tunable arguments in the general vocabulary
(``neighbors``, ``dist_power``; ``cost``, ``margin``, ``rbf_sigma``; ``trees``,
``min_n``) and maps them onto an estimator's own parameters, so a tuning job
can sweep any model the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbors import CellIndex, build_index, search, vote


@dataclass
class NeighborVoteModel:
    index: CellIndex
    k: int
    exact: bool

    def predict(self, probes: DataFrame, id_col: str, vec_col: str) -> DataFrame:
        neigh = search(self.index, probes, id_col, vec_col, self.k, exact=self.exact)
        votes = vote(neigh).withColumnRenamed("qid", id_col)
        return probes.select(id_col).join(votes, id_col, "left")


@dataclass
class NearestNeighborSpec:
    """``nearest_neighbor(neighbors, dist_power)``: Minkowski vote classifier.

    Through a specification the search defaults to the approximate cell index
    (automatic ``nlist`` and ``nprobe``), not the exhaustive search.
    """

    neighbors: int = 5
    dist_power: float = 2.0
    algo: str = "ivfflat"

    def fit(self, df: DataFrame, id_col: str, vec_col: str, label_col: str, dim: int) -> NeighborVoteModel:
        metric = "euclidean" if self.dist_power == 2.0 else "minkowski"
        index = build_index(
            df.filter(F.col(label_col).isNotNull()), id_col, vec_col, dim,
            metric=metric, p=self.dist_power, payload=(label_col,),
        )
        if label_col != "label":
            index.table = index.table.withColumnRenamed(label_col, "label")
        return NeighborVoteModel(index, self.neighbors, exact=(self.algo == "brute"))
