"""Feature scoring, binning, information measures and model metrics.

Inputs are feature tables read as text (as from a CSV export). Each measure is
a ``groupBy`` over an unpivoted (feature, value) frame, so all features are
scored in the same passes; per-feature constants (min, max, bin edges) are one
row per feature and are broadcast as such.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shared import written
from ..functions.exprs import parse_number, round_half_up
from ..functions.joins import join_null_safe
from .profile import column_statistics, infer_column_types, text_long

# Weights of the composite feature score.
SCORE_WEIGHTS = {"completeness": 0.15, "variability": 0.20, "abs_correlation": 0.35, "normalized_mi": 0.30}


def feature_types(long: DataFrame) -> DataFrame:
    """numeric or categorical per feature, by the share of values that parse."""
    t = infer_column_types(column_statistics(long))
    return t.select(
        F.col("column_name").alias("feature"),
        F.when(F.col("data_type") == "numeric", "numeric").otherwise("categorical").alias("data_type"),
    )


def feature_quality(df: DataFrame, features: list[str]) -> DataFrame:
    """Completeness (1 - NULL-or-blank rate) and variability of each feature.

    Numeric: min(1, std / |mean|), std alone when the mean is 0 (sample std,
    0 below two values). Categorical with r = distinct / non-null: 0.1 when
    (r > 0.95 and more than 50 values) or r < 0.01, else min(1, 5 r).
    """
    long = text_long(df, features)
    types = feature_types(long)
    agg = long.groupBy(F.col("column_name").alias("feature")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("blank")).alias("_nulls"),
        F.count_distinct(F.when(~F.col("blank"), F.col("value"))).alias("unique_values"),
        F.avg("number").alias("_mean"),
        F.stddev_samp("number").alias("_sd"),
        F.count("number").alias("_nn"),
    )
    j = agg.join(types, "feature")
    null_rate = F.col("_nulls") / F.col("_rows")
    non_null = F.col("_rows") - F.col("_nulls")
    sd = F.when(F.col("_nn") >= 2, F.col("_sd")).otherwise(F.lit(0.0))
    numeric_var = F.when(F.col("_mean") == 0, sd).otherwise(F.least(F.lit(1.0), sd / F.abs(F.col("_mean"))))
    r = F.col("unique_values") / non_null
    cat_var = F.when(
        ((r > 0.95) & (non_null > 50)) | (r < 0.01), F.lit(0.1)
    ).otherwise(F.least(F.lit(1.0), r * 5.0))
    variability = F.when(F.col("data_type") == "numeric", numeric_var).otherwise(
        F.when(non_null > 0, cat_var).otherwise(F.lit(0.0))
    )
    return j.select(
        "feature",
        "data_type",
        round_half_up(null_rate, 4).alias("null_rate"),
        F.col("unique_values").cast("long"),
        round_half_up(F.lit(1.0) - null_rate, 4).alias("completeness"),
        round_half_up(F.least(F.lit(1.0), variability), 4).alias("variability"),
    )


def feature_correlation(df: DataFrame, features: list[str], target: str, min_pairs: int = 5) -> DataFrame:
    """|Pearson r| of each numeric feature with the target over complete pairs;
    0 when either side is constant; omitted with ``min_pairs`` or fewer pairs.

    Without a numeric target there is no correlation: more than 80% of all rows
    must hold a number there.
    """
    long = text_long(df, features)
    numeric = feature_types(long).filter(F.col("data_type") == "numeric").select("feature")
    rows = df.select(
        parse_number(target).alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), parse_number(f).alias("_x")) for f in features])
        ).alias("_p"),
    ).select("_y", "_p.feature", "_p._x")
    both = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    # One row per feature: bounded by the table's width.
    agg = rows.join(F.broadcast(numeric), "feature", "left_semi").groupBy("feature").agg(
        F.count("_y").alias("_targets"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(both).alias("_n"),
        F.covar_samp("_x", "_y").alias("_cov"),
        F.stddev_samp(F.when(both, F.col("_x"))).alias("_sx"),
        F.stddev_samp(F.when(both, F.col("_y"))).alias("_sy"),
    )
    corr = F.coalesce(F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")), F.lit(0.0))
    return agg.filter((F.col("_n") > min_pairs) & (F.col("_targets") > 0.8 * F.col("_rows"))).select(
        "feature", round_half_up(F.abs(corr), 4).alias("abs_correlation")
    )


def _bin_label(x: F.Column, lo: F.Column, hi: F.Column, bins: int) -> F.Column:
    step = (hi - lo) / bins
    k = F.least(F.floor((x - lo) / step), F.lit(bins - 1)).cast("long")
    return (
        F.when(hi == lo, F.lit("bin_0"))
        .when(x.isNull(), F.lit("NA"))
        .otherwise(F.concat(F.lit("bin_"), k.cast("string")))
    )


def equal_width_bins(df: DataFrame, key: str, features: list[str], bins: int = 10) -> DataFrame:
    """(key, feature, bin) for each numeric feature: bin_k with
    k = min(floor((x - min) / step), bins - 1); a constant feature is bin_0 in every row; other NULLs are NA."""
    long = df.select(
        F.col(key),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), parse_number(f).alias("x")) for f in features])
        ).alias("_p"),
    ).select(key, "_p.feature", "_p.x")
    # One row per feature: bounded by the table's width.
    edges = long.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    j = long.join(F.broadcast(edges), "feature")
    return j.select(key, "feature", _bin_label(F.col("x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))


def binned_values(df: DataFrame, key: str, numeric: list[str], categorical: list[str], bins: int = 10) -> DataFrame:
    """(key, feature, value): numeric features as bin labels, categorical ones as
    text with NULL kept as its own category."""
    b = equal_width_bins(df, key, numeric, bins).select(key, "feature", F.col("bin").alias("value"))
    if not categorical:
        return b
    cats = df.select(
        F.col(key),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical])
        ).alias("_p"),
    ).select(key, "_p.feature", "_p.value")
    return b.unionByName(cats)


def binned_table(df: DataFrame, numeric: list[str], categorical: list[str], bins: int = 10) -> DataFrame:
    """The columns as categories: numeric ones as bin labels, the others as text with NULL kept."""
    ends = [F.struct(F.min(parse_number(c)).alias("lo"), F.max(parse_number(c)).alias("hi")).alias(c) for c in numeric]
    edges = df.agg(F.struct(*ends)).scalar() if numeric else None
    return df.select(
        *[_bin_label(parse_number(c), edges[c]["lo"], edges[c]["hi"], bins).alias(c) for c in numeric],
        *[F.col(c).cast("string").alias(c) for c in categorical],
    )


def _entropy_of_counts(counts: DataFrame, group: str) -> DataFrame:
    """Entropy per group from (group, value, n) counts.

    Group totals are a small aggregate joined back on the group key, so a
    group with very many distinct values is still spread over many tasks.
    """
    totals = counts.groupBy(group).agg(F.sum("n").alias("_total"))
    p = F.col("n") / F.col("_total")
    return (
        join_null_safe(counts, totals, [group])
        .withColumn("_h", -p * F.log2(p))
        .groupBy(group)
        .agg(F.sum("_h").alias("entropy"))
    )


def column_entropy(values: DataFrame) -> DataFrame:
    """Shannon entropy in bits of each feature's values over all rows."""
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    h = _entropy_of_counts(counts, "feature")
    return h.select(F.col("feature").alias("column_name"), round_half_up("entropy", 4).alias("entropy"))


def mutual_information(table: DataFrame, target: str = "target") -> DataFrame:
    """MI in bits of each other column with the target, and MI / H(target) capped at 1
    (0 when the target's entropy is 0).

    ``table`` holds categories, as ``binned_table`` gives them; NULL is one. All
    contingency tables are counted in one pass over its rows, and everything else
    follows from these counts, with no window over a whole feature.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in table.columns if c != target])
    joint = written(
        table.select(F.col(target).alias("_t"), F.inline(cells)).groupBy("feature", "value", "_t").agg(F.count(F.lit(1)).alias("n")), "contingency"
    )
    pf = joint.groupBy("feature", "value").agg(F.sum("n").alias("_nf"))
    pt = joint.groupBy("feature", "_t").agg(F.sum("n").alias("_nt"))
    # Every row has a value of the target, so these are the target's counts for any feature.
    share = F.col("_nt") / F.col("_n")
    totals = pt.groupBy("feature").agg(F.sum("_nt").alias("_n"))
    entropy = pt.join(totals, "feature").groupBy("feature").agg(F.sum(-share * F.log2(share)).alias("_ht"))
    j = join_null_safe(join_null_safe(joint, pf, ["feature", "value"]), pt, ["feature", "_t"]).join(totals, "feature")
    term = F.col("n") / F.col("_n") * F.log2(F.col("n") * F.col("_n") / (F.col("_nf") * F.col("_nt")))
    mi = j.groupBy("feature").agg(F.sum(term).alias("mi")).join(entropy, "feature")
    norm = F.when(F.col("_ht") > 0, F.least(F.lit(1.0), F.col("mi") / F.col("_ht"))).otherwise(F.lit(0.0))
    return mi.select("feature", round_half_up("mi", 4).alias("mi"), round_half_up(norm, 4).alias("normalized_mi"))


# Components that each scoring method leaves out.
LEFT_OUT = {"all": (), "correlation": ("normalized_mi",), "mutual_info": ("abs_correlation",)}


def rank_features(
    quality: DataFrame, correlation: DataFrame, information: DataFrame, method: str = "all", top: int | None = None
) -> DataFrame:
    """Weighted mean of the components present (each already rounded to 4
    places), ranked by score then feature name; the ``top`` features if given.

    ``method`` scores by all components, or without mutual information
    (``correlation``), or without correlation (``mutual_info``).
    """
    weights = {c: w for c, w in SCORE_WEIGHTS.items() if c not in LEFT_OUT[method]}
    j = (
        quality.select("feature", "data_type", "completeness", "variability")
        .join(correlation, "feature", "left")
        .join(information.select("feature", "normalized_mi"), "feature", "left")
    )
    num = sum(
        (F.coalesce(F.col(c) * w, F.lit(0.0)) for c, w in weights.items()), F.lit(0.0)
    )
    den = sum((F.when(F.col(c).isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for c, w in weights.items()), F.lit(0.0))
    scored = j.withColumn("composite_score", round_half_up(num / den, 4))
    # One row per feature: a global ranking window over a bounded frame.
    order = Window.orderBy(F.col("composite_score").desc(), F.col("feature").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order))
    return ranked if top is None else ranked.filter(F.col("rank") <= top)


def classifier_metrics(df: DataFrame, label: str, prediction: str, score: str | None, by: list[str]) -> DataFrame:
    """Accuracy, precision, recall, F1 (a zero denominator gives 0) and ROC AUC
    (ties count half; NULL when a class is absent), per segment.

    AUC comes from counts per distinct score: each positive at score s beats
    the negatives below s and ties with those at s, so no pairs are formed.
    """
    y = F.col(label).cast("int") == 1
    yhat = F.col(prediction).cast("int") == 1
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y & yhat).alias("_tp"),
        F.count_if(~y & yhat).alias("_fp"),
        F.count_if(y & ~yhat).alias("_fn"),
        F.count_if(~y & ~yhat).alias("_tn"),
    )
    prec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + F.col("_fp")).cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + F.col("_fn")).cast("double")), F.lit(0.0))
    f1 = F.when(prec + rec > 0, F.lit(2.0) * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    base = g.select(
        *by,
        ((F.col("_tp") + F.col("_tn")) / F.col("_n")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        f1.alias("f1"),
    )
    if score is None:
        return base.withColumn("auc_roc", F.lit(None).cast("double"))
    per_score = df.groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg")
    )
    # Negatives below each score: a prefix sum over range partitions of
    # (segment, score), so a segment with many distinct scores (a continuous
    # score) spans many tasks; block totals carry the sum across blocks.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, "_s"]
    # Written, so that both branches below read the same blocks.
    ranged = written(per_score.repartitionByRange(n_parts, *keys).withColumn("_pid", F.spark_partition_id()), "scores")
    blocks = ranged.groupBy("_pid", *by).agg(F.sum("_neg").alias("_bneg"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if by else (
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select(
        F.col("_pid").alias("_opid"),
        *[F.col(b).alias(f"_o_{b}") for b in by],
        F.coalesce(F.sum("_bneg").over(earlier), F.lit(0)).alias("_off"),
    )
    local_w = Window.partitionBy("_pid", *by).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_lbelow", F.coalesce(F.sum("_neg").over(local_w), F.lit(0)))
    cond = F.col("_pid") == F.col("_opid")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"_o_{b}"))
    ranked = local.join(offsets, cond).withColumn("_below", F.col("_off") + F.col("_lbelow"))
    auc = ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_w"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    ).select(
        *by,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_w") / (F.col("_P") * F.col("_N"))).alias("auc_roc"),
    )
    return join_null_safe(base, auc, by, "left")


def regressor_metrics(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: n, MAE, RMSE and R^2 = 1 - SSE / SST (NULL when all y are equal), in one pass."""
    e = F.col(y) - F.col(pred)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        (F.max(y) > F.min(y)).alias("_varies"),
    )
    return agg.select(
        *by,
        "n",
        "mae",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_varies"), F.lit(1.0) - F.try_divide("_sse", "_sst")).alias("r2"),
    )


def numeric_transforms(df: DataFrame, key: str, col: str, bins: int = 5) -> DataFrame:
    """log1p (NULL at or below -1), square root of max(x, 0), square and
    right-closed equal-width bins 0..bins-1 (a value on an inner edge goes to the
    lower bin; the minimum is bin 0)."""
    x = F.col(col).cast("double")
    # Min and max are scalar subqueries: computed once, inlined as constants.
    lo = df.agg(F.min(x)).scalar()
    hi = df.agg(F.max(x)).scalar()
    j = df
    step = (hi - lo) / bins
    above = [F.when(x > lo + step * k, 1).otherwise(0) for k in range(1, bins)]
    binned = sum(above[1:], above[0]) if above else F.lit(0)
    return j.select(
        key,
        x.alias(col),
        F.when(x > -1, F.log1p(x)).alias(f"{col}_log"),
        F.when(x.isNotNull(), F.sqrt(F.greatest(x, F.lit(0.0)))).alias(f"{col}_sqrt"),
        (x * x).alias(f"{col}_squared"),
        F.when(x.isNotNull(), binned).cast("int").alias(f"{col}_binned"),
    )


def time_features(df: DataFrame, col: str, keep: list[str], prefix: str | None = None) -> DataFrame:
    """Hour, weekday (Monday 0), month, weekend flag and cyclical hour of a
    timestamp column, named ``<prefix>_hour`` and so on (the prefix defaults to
    the column name without a trailing ``_at``)."""
    name = prefix or (col[:-3] if col.endswith("_at") else col)
    ts = F.col(col)
    hour = F.hour(ts)
    dow = F.weekday(ts)
    angle = F.lit(2.0 * math.pi) * hour / 24.0
    return df.select(
        *keep,
        hour.cast("int").alias(f"{name}_hour"),
        dow.cast("int").alias(f"{name}_dayofweek"),
        F.month(ts).cast("int").alias(f"{name}_month"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias(f"{name}_is_weekend"),
        F.sin(angle).alias(f"{name}_hour_sin"),
        F.cos(angle).alias(f"{name}_hour_cos"),
    )


def forest_importance(
    df: DataFrame, label: str, numeric: list[str], categorical: list[str], trees: int = 100, top: int = 20, seed: int = 7
) -> DataFrame:
    """Top features by importance in a distributed random forest classifier.

    Categorical features are string-indexed (NULL is its own category) and
    passed to the forest as categorical; importances are non-negative and sum
    to 1 over the inputs. Rank 1 is the most important.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    spark = df.sparkSession
    prepared = df.select(
        F.col(label).cast("double").alias("_label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        *[F.coalesce(F.col(c).cast("string"), F.lit("__null__")).alias(c) for c in categorical],
    ).filter(F.col("_label").isNotNull())
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep") for c in categorical]
    index_model = Pipeline(stages=indexers).fit(prepared)
    categories = max([len(m.labels) + 1 for m in index_model.stages] + [2])
    inputs = list(numeric) + [f"_{c}_idx" for c in categorical]
    assembled = VectorAssembler(inputCols=inputs, outputCol="_features").transform(index_model.transform(prepared))
    forest = RandomForestClassifier(
        labelCol="_label", featuresCol="_features", numTrees=trees, maxBins=max(32, categories), seed=seed
    ).fit(assembled)
    names = list(numeric) + list(categorical)
    rows = [(n, float(v)) for n, v in zip(names, forest.featureImportances.toArray())]
    out = spark.createDataFrame(rows, "feature string, importance double")
    # One row per input feature: a global ranking window over a bounded frame.
    ranked = out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature"))))
    return ranked.filter(F.col("rank") <= top)
