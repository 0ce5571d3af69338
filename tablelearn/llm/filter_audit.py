"""How filters of a corpus overlap, whatever order they run in.

Every row carries one failure flag per filter. Rows are counted by their
combination of flags, at most 2^filters per part, and all the rest follows from
these counts: ``v(S)`` is how many rows the filters of a coalition ``S`` remove
together. Each filter's fair share of the removed rows (its Shapley value) comes
from the potential of Hart and Mas-Colell, ``P(S) = (v(S) + sum of P(S without
i)) / |S|``: it is the potential of all filters minus the potential without that
filter. What a filter removes at a step of an order is the difference between
two coalitions.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text is short (A), poor in distinct words (B), rich in capitals (C) or holds symbols (D).

    A null text counts as an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def with_earlier_copy(rows: DataFrame, row_id: str, content: str, flag: str) -> DataFrame:
    """Mark in ``flag`` the rows whose ``content`` a row with a smaller id has too.

    The first id of each content comes from one aggregation, which large groups
    of copies reach already reduced, and meets its row again by content and id,
    so no group gathers in one task. A null id has no smaller one; rows that
    repeat the smallest id all count as first.
    """
    first = rows.groupBy(F.col(content).alias("_content")).agg(F.min(row_id).alias("_first"))
    same = (F.col(content) == F.col("_content")) & (F.col(row_id) == F.col("_first"))
    marked = rows.join(first, same, "left").withColumn(flag, F.col("_first").isNull() & F.col(row_id).isNotNull())
    return marked.drop("_content", "_first")


def _let(value: Column, result) -> Column:
    """``result(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), result)[0]


def _removed(counts: Column, field: str, coalitions: int) -> Column:
    """By coalition: how many of the counted rows fail at least one of its filters."""

    def in_coalition(coalition: Column) -> Column:
        return F.aggregate(
            counts,
            F.lit(0).cast("long"),
            lambda total, row: total + F.when(row["failed"].bitwiseAND(coalition) != 0, row[field]).otherwise(0),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(coalitions - 1)), in_coalition)


def _potentials(removed: Column, filters: int) -> Column:
    """By coalition: its potential times ``filters!``, which is a whole number."""

    def with_next(known: Column, coalition: Column) -> Column:
        total = removed[coalition] * factorial(filters)
        for i in range(filters):
            smaller = known[coalition.bitwiseXOR(F.lit(1 << i))]
            total = total + F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, smaller).otherwise(0)
        return F.concat(known, F.array(F.call_function("div", total, F.bit_count(coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), with_next)


def audit(rows: DataFrame, part: str, filters: list[str], losses: list[str]) -> DataFrame:
    """What every filter does at every step of every order, per part.

    ``filters`` names boolean columns that are true where a row fails; their
    names, one letter each, spell ``filter_order``. ``losses`` names boolean
    columns of rows whose removal is to be counted. Null flags count as false,
    a null part as an empty string; a table without rows has no parts.

    Columns: the part, ``filter_order``, ``step`` from 1, ``kept`` after the
    step, ``removed`` in it, ``redundant`` (fails, but was removed earlier),
    ``unique_fails`` (fails this filter alone), each loss, and ``shapley``:
    what the filter removes at its step, summed over all orders.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    failed = sum(F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters))
    lost = [F.count_if(F.col(name)).alias(name) for name in losses]
    counts = rows.groupBy(F.coalesce(F.col(part), F.lit("")).alias(part), failed.alias("failed")).agg(F.count("*").alias("rows"), *lost)
    by_part = counts.groupBy(part).agg(
        F.sum("rows").alias("total"), F.collect_list(F.struct("failed", "rows", *losses)).alias("counts")
    )
    games = by_part.select(part, "total", *[_removed(F.col("counts"), name, everyone + 1).alias(name) for name in ["rows", *losses]])
    potential = _let(F.col("rows"), lambda removed: _potentials(removed, n))
    orders = ["".join(order) for order in permutations(filters)]
    steps = (
        games.withColumn("potential", potential)
        .withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    )
    bit = {name: 1 << i for i, name in enumerate(filters)}

    def members(letters: Column) -> Column:
        return sum(F.when(F.contains(letters, F.lit(name)), value).otherwise(0) for name, value in bit.items())

    own = members(F.substring("filter_order", F.col("step"), F.lit(1)))
    before = members(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    steps = steps.withColumn("own", own).withColumn("before", before).withColumn("after", F.col("own") + F.col("before"))

    def step_difference(name: str) -> Column:
        return F.col(name)[F.col("after")] - F.col(name)[F.col("before")]

    without = F.lit(everyone) - F.col("own")
    return steps.select(
        part,
        "filter_order",
        "step",
        (F.col("total") - F.col("rows")[F.col("after")]).alias("kept"),
        step_difference("rows").alias("removed"),
        (F.col("rows")[F.col("own")] - step_difference("rows")).alias("redundant"),
        (F.col("rows")[F.lit(everyone)] - F.col("rows")[without]).alias("unique_fails"),
        *[step_difference(name).alias(name) for name in losses],
        (F.col("potential")[F.lit(everyone)] - F.col("potential")[without]).alias("shapley"),
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the four text filters and exact copies (E) of ``docs`` per ``source``.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels``
    calls good (quality 1) or toxic (toxic 1). Labels without a document are
    ignored, and a document labelled several times has each label that any of
    its rows gives. Documents without an id have no label and no earlier copy.
    """
    text = F.coalesce("text", F.lit(""))
    failures = [failure.alias(name) for name, failure in text_failures(F.col("text")).items()]
    flags = docs.select("doc_id", F.col("source").cast("string").alias("part"), *failures, F.sha2(text, 256).alias("content"))
    labelled = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good_lost"), F.bool_or(F.col("toxic") == 1).alias("toxic_lost")
    )
    flags = with_earlier_copy(flags, "doc_id", "content", "E")
    flags = flags.join(labelled, F.col("doc_id") == F.col("labelled_id"), "left")
    return audit(flags, "part", ["A", "B", "C", "D", "E"], ["good_lost", "toxic_lost"])
