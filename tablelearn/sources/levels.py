"""Declared class levels: the ordered list a classifier encodes labels with."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A level list lives on the driver with the model; refuse absurd sizes.
MAX_LEVELS = 100_000


def normalise_label(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


@dataclass(frozen=True)
class Levels:
    """Ordered class levels with their per-class weights."""

    names: tuple[str, ...]
    class_weights: tuple[float, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Levels":
        rows = (
            df.select(normalise_label("level").alias("level"), "level_pos", "class_weight")
            .orderBy("level_pos")
            .limit(MAX_LEVELS + 1)
            .collect()
        )
        if len(rows) > MAX_LEVELS:
            raise ValueError(f"more than {MAX_LEVELS} declared levels")
        names = tuple(r["level"] for r in rows)
        if len(set(names)) != len(names):
            raise ValueError("declared levels repeat")
        return cls(names, tuple(float(r["class_weight"]) for r in rows))

    def code(self, label: Column) -> Column:
        """0-based level code, null for null or undeclared labels."""
        arr = F.array(*[F.lit(n) for n in self.names])
        pos = F.array_position(arr, label)
        return F.when(pos > 0, (pos - 1).cast("int"))

    def decode(self, code: Column) -> Column:
        arr = F.array(*[F.lit(n) for n in self.names])
        return F.when(code.isNotNull(), F.element_at(arr, code + 1))

    def restrict(self, label: Column) -> Column:
        """The label when it is declared, else null."""
        return F.when(label.isin(list(self.names)), label)

    def weight_of(self, label: Column) -> Column:
        expr = None
        for n, w in zip(self.names, self.class_weights):
            expr = (F.when(label == n, F.lit(w))) if expr is None else expr.when(label == n, F.lit(w))
        return expr
