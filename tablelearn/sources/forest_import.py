"""Importers for exported tree ensembles: XGBoost JSON and LightGBM text.

Both parse the model files held in a table (one file per row) with Spark
functions -- ``from_json`` with a declared schema, ``split`` and
``str_to_map`` -- and explode them into one *node table*:

    model_id, tree, class_index, node, is_leaf, feature, threshold,
    default_left, [missing_type], left, right, value, [base_score], objective

Unsupported content (categorical splits, unknown objectives) fails the job
with ``raise_error`` instead of producing a forest that scores wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Objectives whose output transform the scorers implement.
XGBOOST_OBJECTIVES = ("reg:squarederror", "reg:linear", "binary:logistic", "multi:softprob", "multi:softmax")
LIGHTGBM_OBJECTIVES = ("regression", "binary", "multiclass")

_XGB_TREE = T.StructType(
    [
        T.StructField("left_children", T.ArrayType(T.IntegerType())),
        T.StructField("right_children", T.ArrayType(T.IntegerType())),
        T.StructField("split_indices", T.ArrayType(T.IntegerType())),
        T.StructField("split_conditions", T.ArrayType(T.DoubleType())),
        T.StructField("default_left", T.ArrayType(T.IntegerType())),
        T.StructField("split_type", T.ArrayType(T.IntegerType())),
        T.StructField("categories", T.ArrayType(T.IntegerType())),
    ]
)

XGB_SCHEMA = T.StructType(
    [
        T.StructField(
            "learner",
            T.StructType(
                [
                    T.StructField(
                        "learner_model_param",
                        T.StructType(
                            [
                                T.StructField("base_score", T.StringType()),
                                T.StructField("num_class", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField("objective", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "gradient_booster",
                        T.StructType(
                            [
                                T.StructField(
                                    "model",
                                    T.StructType(
                                        [
                                            T.StructField("tree_info", T.ArrayType(T.IntegerType())),
                                            T.StructField("trees", T.ArrayType(_XGB_TREE)),
                                        ]
                                    ),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        )
    ]
)


def _fail_unless(cond: Column, message: str) -> Column:
    return F.when(cond, F.lit(True)).otherwise(F.raise_error(F.lit(message)))


def xgboost_nodes(models: DataFrame) -> DataFrame:
    """Node table of every ``xgboost_json`` model in ``models``."""
    parsed = models.filter(F.col("format") == "xgboost_json").select(
        "model_id", F.from_json("body", XGB_SCHEMA)["learner"].alias("l")
    )
    learner = parsed.select(
        "model_id",
        F.col("l.objective.name").alias("objective"),
        F.col("l.learner_model_param.base_score").cast("double").alias("base_score"),
        F.col("l.gradient_booster.model.tree_info").alias("tree_info"),
        F.col("l.gradient_booster.model.trees").alias("trees"),
    ).withColumn(
        "_obj_ok",
        _fail_unless(F.col("objective").isin(*XGBOOST_OBJECTIVES), "unsupported XGBoost objective"),
    )
    trees = learner.select(
        "model_id", "objective", "base_score", "_obj_ok", "tree_info",
        F.posexplode("trees").alias("tree", "t"),
    )
    nodes = trees.select(
        "model_id",
        F.col("tree").cast("int").alias("tree"),
        F.coalesce(F.element_at("tree_info", F.col("tree") + 1), F.lit(0)).cast("int").alias("class_index"),
        "objective",
        "base_score",
        "_obj_ok",
        _fail_unless(
            F.coalesce(F.size("t.categories"), F.lit(0)) <= 0, "categorical splits are not supported"
        ).alias("_cat_ok"),
        F.posexplode(
            F.arrays_zip(
                F.col("t.left_children").alias("l"),
                F.col("t.right_children").alias("r"),
                F.col("t.split_indices").alias("f"),
                F.col("t.split_conditions").alias("c"),
                F.col("t.default_left").alias("dl"),
                F.col("t.split_type").alias("st"),
            )
        ).alias("node", "n"),
    )
    leaf = F.col("n.l") == -1
    return nodes.filter(
        F.col("_obj_ok") & F.col("_cat_ok")
        & _fail_unless(F.coalesce(F.col("n.st"), F.lit(0)) == 0, "categorical splits are not supported")
    ).select(
        "model_id",
        "tree",
        "class_index",
        F.col("node").cast("int").alias("node"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("n.f")).cast("int").alias("feature"),
        F.when(~leaf, F.col("n.c")).alias("threshold"),
        F.when(~leaf, F.col("n.dl") != 0).alias("default_left"),
        F.when(~leaf, F.col("n.l")).cast("int").alias("left"),
        F.when(~leaf, F.col("n.r")).cast("int").alias("right"),
        F.when(leaf, F.col("n.c")).alias("value"),
        "base_score",
        "objective",
    )


def _ints(s: Column) -> Column:
    return F.transform(F.split(F.trim(s), " "), lambda v: v.cast("int"))


def _doubles(s: Column) -> Column:
    return F.transform(F.split(F.trim(s), " "), lambda v: v.cast("double"))


def lightgbm_nodes(models: DataFrame) -> DataFrame:
    """Node table of every ``lightgbm_text`` model in ``models``."""
    blocks = models.filter(F.col("format") == "lightgbm_text").select(
        "model_id",
        F.split(
            F.regexp_replace(F.col("body"), r"\r", ""),
            r"\n\s*\nTree=",
        ).alias("parts"),
    )

    def kv(block: Column) -> Column:
        cleaned = F.regexp_replace(F.regexp_replace(block, r"\nend of trees[\s\S]*$", ""), r"\n+", "\n")
        lines = F.filter(F.split(F.trim(cleaned), "\n"), lambda x: F.instr(x, "=") > 0)
        return F.map_from_entries(
            F.transform(
                lines,
                lambda x: F.struct(
                    F.substring_index(x, "=", 1).alias("k"),
                    F.regexp_extract(x, r"^[^=]*=(.*)$", 1).alias("v"),
                ),
            )
        )

    header = blocks.select(
        "model_id",
        kv(F.element_at("parts", 1)).alias("h"),
        F.posexplode(F.slice("parts", 2, 1 << 30)).alias("pos", "block"),
    )
    trees = header.select(
        "model_id",
        F.col("h")["objective"].alias("objective"),
        F.coalesce(F.col("h")["num_tree_per_iteration"].cast("int"), F.lit(1)).alias("per_iter"),
        F.substring_index("block", "\n", 1).cast("int").alias("tree"),
        kv(F.concat(F.lit("x=0\n"), F.col("block"))).alias("t"),
    )
    obj_name = F.split(F.col("objective"), " ").getItem(0)
    trees = trees.withColumn(
        "_ok",
        _fail_unless(obj_name.isin(*LIGHTGBM_OBJECTIVES), "unsupported LightGBM objective")
        & _fail_unless(F.coalesce(F.col("t")["num_cat"].cast("int"), F.lit(0)) == 0,
                       "categorical splits are not supported"),
    ).filter(F.col("_ok"))
    base = trees.select(
        "model_id",
        "objective",
        "tree",
        (F.col("tree") % F.col("per_iter")).cast("int").alias("class_index"),
        F.col("t")["num_leaves"].cast("int").alias("num_leaves"),
        _ints(F.col("t")["split_feature"]).alias("sf"),
        _doubles(F.col("t")["threshold"]).alias("th"),
        _ints(F.col("t")["decision_type"]).alias("dt"),
        _ints(F.col("t")["left_child"]).alias("lc"),
        _ints(F.col("t")["right_child"]).alias("rc"),
        _doubles(F.col("t")["leaf_value"]).alias("lv"),
    )

    def child(c: Column) -> Column:
        return F.when(c >= 0, c).otherwise(F.col("num_leaves") - 1 + (-c - 1))

    internal = base.filter(F.col("num_leaves") > 1).select(
        "model_id", "objective", "tree", "class_index", "num_leaves",
        F.posexplode(
            F.arrays_zip(
                F.col("sf").alias("f"), F.col("th").alias("t"), F.col("dt").alias("d"),
                F.col("lc").alias("l"), F.col("rc").alias("r"),
            )
        ).alias("node", "n"),
    )
    dt = F.col("n.d")
    internal = internal.filter(
        _fail_unless(F.pmod(dt, F.lit(2)) == 0, "categorical splits are not supported")
    ).select(
        "model_id", "tree", "class_index",
        F.col("node").cast("int").alias("node"),
        F.lit(False).alias("is_leaf"),
        F.col("n.f").alias("feature"),
        F.col("n.t").alias("threshold"),
        (F.pmod(F.floor(dt / 2), F.lit(2)) == 1).alias("default_left"),
        F.element_at(
            F.array(F.lit("none"), F.lit("zero"), F.lit("nan"), F.lit("nan")),
            (F.pmod(F.floor(dt / 4), F.lit(4)) + 1).cast("int"),
        ).alias("missing_type"),
        child(F.col("n.l")).cast("int").alias("left"),
        child(F.col("n.r")).cast("int").alias("right"),
        F.lit(None).cast("double").alias("value"),
        "objective",
    )
    leaves = base.select(
        "model_id", "objective", "tree", "class_index", "num_leaves",
        F.posexplode("lv").alias("j", "v"),
    ).select(
        "model_id", "tree", "class_index",
        (F.col("num_leaves") - 1 + F.col("j")).cast("int").alias("node"),
        F.lit(True).alias("is_leaf"),
        F.lit(None).cast("int").alias("feature"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("boolean").alias("default_left"),
        F.lit(None).cast("string").alias("missing_type"),
        F.lit(None).cast("int").alias("left"),
        F.lit(None).cast("int").alias("right"),
        F.col("v").alias("value"),
        "objective",
    )
    return internal.unionByName(leaves)
