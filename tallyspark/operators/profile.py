"""Dataset profiling and summary reports over tables read as text.

Every value is treated as text, as in a CSV export: blank means NULL or only
white space, and a value is numeric when, trimmed, it is a finite decimal
number. The table is unpivoted once to (column_name, value) and each statistic
is a ``groupBy(column_name)`` aggregate, so a profile costs a few passes no
matter how many columns the table has.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import is_blank, parse_number, pct, round_half_up
from ..functions.quantiles import exact_quantiles, quantile_columns
from ..functions.shared import written
from ..sources.tables import read_as_text

QUARTILES = (0.25, 0.5, 0.75)


def text_long(df: DataFrame, columns=None) -> DataFrame:
    """(column_name, value, is_blank, number) for every cell of the chosen columns."""
    columns = list(columns or df.columns)
    text = read_as_text(df.select(*columns))
    long = text.unpivot([], columns, "column_name", "value")
    return long.select(
        "column_name",
        "value",
        is_blank("value").alias("blank"),
        parse_number("value").alias("number"),
    )


def column_statistics(long: DataFrame) -> DataFrame:
    """All statistics of each column that tasks can merge, from one pass: counts of
    rows, blanks and numbers, the numbers' moments, and lengths of text."""
    filled = ~F.col("blank")
    length = F.when(filled, F.length("value"))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("blank").alias("null_count"),
        F.count_if(filled & F.col("number").isNotNull()).alias("parsed"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.sum("number").alias("sum"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("deviation"),
        F.count("number").alias("numbers"),
        F.min(length).cast("long").alias("min_length"),
        F.max(length).cast("long").alias("max_length"),
        F.avg(length).alias("avg_length"),
    )


def infer_column_types(statistics: DataFrame, threshold: float = 0.8) -> DataFrame:
    """numeric when parsed values exceed ``threshold`` x non-blank values (and at
    least one parses), else text. All rows count."""
    non_blank = F.col("total_rows") - F.col("null_count")
    numeric = (F.col("parsed") > non_blank * threshold) & (F.col("parsed") > 0)
    return statistics.select(
        "column_name", non_blank.alias("non_blank"), "parsed", F.when(numeric, "numeric").otherwise("text").alias("data_type")
    )


def value_counts(long: DataFrame) -> DataFrame:
    """Occurrences of each distinct non-blank value per column (exact text)."""
    return (
        long.filter(~F.col("blank"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def profile_completeness(statistics: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows, blanks, distinct non-blank values and their shares of all rows."""
    uniques = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_values"))
    j = statistics.select("column_name", "total_rows", "null_count").join(uniques, "column_name", "left").withColumn(
        "unique_values", F.coalesce(F.col("unique_values"), F.lit(0)).cast("long")
    )
    return j.select(
        "column_name",
        "total_rows",
        "null_count",
        F.coalesce(pct("null_count", "total_rows", 2), F.lit(0.0)).alias("null_pct"),
        "unique_values",
        F.coalesce(pct("unique_values", "total_rows", 2), F.lit(0.0)).alias("cardinality_pct"),
    )


def numeric_values(long: DataFrame, types: DataFrame) -> DataFrame:
    """Parsed values of the numeric columns (others skipped)."""
    numeric_cols = types.filter(F.col("data_type") == "numeric").select("column_name")
    # One row per column of the profiled table: a size bounded by its width.
    return long.filter(F.col("number").isNotNull()).join(F.broadcast(numeric_cols), "column_name", "left_semi")


def profile_numeric(statistics: DataFrame, types: DataFrame, nums: DataFrame) -> DataFrame:
    """min, max (unrounded); mean, median, sample std (0 below two values) and
    quartiles interpolated at (n - 1) p, rounded to 4 places. Quantiles are
    exact and distributed (``exact_quantiles``)."""
    numeric = statistics.join(types.filter("data_type = 'numeric'").select("column_name"), "column_name", "left_semi")
    q = quantile_columns(
        exact_quantiles(nums, "column_name", "number", QUARTILES),
        "column_name",
        {0.25: "_q25", 0.5: "_q50", 0.75: "_q75"},
    )
    return numeric.join(q, "column_name", "left").select(
        "column_name",
        "min",
        "max",
        round_half_up("mean", 4).alias("mean"),
        round_half_up("_q50", 4).alias("median"),
        round_half_up(F.when(F.col("numbers") >= 2, F.col("deviation")).otherwise(F.lit(0.0)), 4).alias("std_dev"),
        round_half_up("_q25", 4).alias("q25"),
        round_half_up("_q75", 4).alias("q75"),
    )


def iqr_outliers(nums: DataFrame, stats: DataFrame, k: float = 1.5) -> DataFrame:
    """Values strictly outside fences built from the rounded quartiles."""
    fences = stats.select(
        "column_name",
        (F.col("q25") - (F.col("q75") - F.col("q25")) * k).alias("_lo"),
        (F.col("q75") + (F.col("q75") - F.col("q25")) * k).alias("_hi"),
    )
    # One row per numeric column: bounded by the table's width.
    j = nums.join(F.broadcast(fences), "column_name")
    out = (F.col("number") < F.col("_lo")) | (F.col("number") > F.col("_hi"))
    agg = j.groupBy("column_name").agg(
        F.count_if(out).alias("outlier_count"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("column_name", "outlier_count", pct("outlier_count", "_n", 2).alias("outlier_pct"))


def profile_text(statistics: DataFrame, types: DataFrame) -> DataFrame:
    """min, max and mean length (code points, untrimmed) of non-blank text values."""
    text = types.filter("data_type = 'text' AND non_blank > 0").select("column_name")
    return statistics.join(text, "column_name", "left_semi").select(
        "column_name", "min_length", "max_length", round_half_up("avg_length", 1).alias("avg_length")
    )


def top_k_per_group(
    df: DataFrame, group: str, order: list, n: int, buckets: int = 64, bucket_key: str = "value"
) -> DataFrame:
    """Exact top-n rows per group without sorting a whole group in one task.

    Rows are first ranked within (group, hash bucket of ``bucket_key``); only
    the n best of each bucket survive, and the final ranking runs over at most
    ``buckets * n`` candidates per group.
    """
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    cand = (
        df.withColumn("_bucket", F.pmod(F.xxhash64(bucket_key), F.lit(buckets)))
        .withColumn("_r", F.row_number().over(local))
        .filter(F.col("_r") <= n)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return cand.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= n)


def top_values(counts: DataFrame, types: DataFrame, n: int = 5) -> DataFrame:
    """The n most frequent non-blank values of each text column; ties by value
    (code-point order)."""
    text_cols = types.filter(F.col("data_type") == "text").select("column_name")
    c = counts.join(F.broadcast(text_cols), "column_name", "left_semi")
    top = top_k_per_group(c, "column_name", [F.col("count").desc(), F.col("value").asc()], n)
    return top.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count")


def quality_flags(completeness: DataFrame, types: DataFrame, outliers: DataFrame) -> DataFrame:
    """Per column, in order: HIGH_NULL_RATE, HAS_NULLS, POTENTIALLY_UNIQUE_KEY,
    CONSTANT_VALUE, HIGH_OUTLIER_RATE."""
    j = completeness.join(types.select("column_name", "data_type"), "column_name", "left").join(
        outliers.select("column_name", "outlier_pct"), "column_name", "left"
    )
    flags = F.array_compact(
        F.array(
            F.when(F.col("null_pct") > 50, F.lit("HIGH_NULL_RATE")),
            F.when((F.col("null_pct") > 0) & (F.col("null_pct") <= 50), F.lit("HAS_NULLS")),
            F.when(
                (F.col("unique_values") == F.col("total_rows")) & (F.col("total_rows") > 1),
                F.lit("POTENTIALLY_UNIQUE_KEY"),
            ),
            F.when(
                (F.col("unique_values") == 1) & (F.col("total_rows") > 1), F.lit("CONSTANT_VALUE")
            ),
            F.when(
                (F.col("data_type") == "numeric") & (F.col("outlier_pct") > 5), F.lit("HIGH_OUTLIER_RATE")
            ),
        )
    )
    return j.select("column_name", flags.alias("quality_flags"))


class Profile:
    """The per-column profile of a table and its dataset totals.

    Each part is computed when it is first asked for, from the column statistics
    and value counts that the parts share.
    """

    def __init__(self, df: DataFrame, columns=None, top_n: int = 5):
        self.columns = list(columns or df.columns)
        self.long = text_long(df, self.columns)
        self.top_n = top_n

    @cached_property
    def statistics(self) -> DataFrame:
        return written(column_statistics(self.long), "column-statistics")

    @cached_property
    def types(self) -> DataFrame:
        return infer_column_types(self.statistics)

    @cached_property
    def counts(self) -> DataFrame:
        return value_counts(self.long)

    @cached_property
    def completeness(self) -> DataFrame:
        return profile_completeness(self.statistics, self.counts)

    @cached_property
    def nums(self) -> DataFrame:
        return numeric_values(self.long, self.types)

    @cached_property
    def numeric(self) -> DataFrame:
        return written(profile_numeric(self.statistics, self.types, self.nums), "numeric-profile")

    @cached_property
    def outliers(self) -> DataFrame:
        return iqr_outliers(self.nums, self.numeric)

    @cached_property
    def text(self) -> DataFrame:
        return profile_text(self.statistics, self.types)

    @cached_property
    def top(self) -> DataFrame:
        return top_values(self.counts, self.types, self.top_n)

    @cached_property
    def flags(self) -> DataFrame:
        return quality_flags(self.completeness, self.types, self.outliers)

    def columns_profile(self) -> DataFrame:
        """One row per column joining every statistic (top values as an array)."""
        tops = self.top.groupBy("column_name").agg(
            F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("top_values")
        )
        completeness, outliers = (written(part, "profile-part") for part in (self.completeness, self.outliers))
        j = self.types
        for part in (completeness, self.numeric, outliers, self.text, tops, quality_flags(completeness, self.types, outliers)):
            j = j.join(part, "column_name", "left")
        return j

    def dataset(self, profile: DataFrame | None = None) -> DataFrame:
        """row_count, column_count and the number of columns with any flag, from
        ``columns_profile`` or a written copy of it."""
        profile = self.columns_profile() if profile is None else profile
        return profile.agg(
            F.coalesce(F.max("total_rows"), F.lit(0)).alias("row_count"),
            F.lit(len(self.columns)).cast("int").alias("column_count"),
            F.count_if(F.size("quality_flags") > 0).cast("int").alias("columns_with_issues"),
        )


def numeric_quantiles_approx(
    columns: dict[str, DataFrame], probabilities=(0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of numeric columns of large tables.

    ``columns`` maps an output name to a one-column frame of values. Each is a
    mergeable ``percentile_approx`` sketch (partial aggregation, no sort); the
    returned values are from the data with a rank error of at most n / accuracy.
    """
    parts = []
    for name, frame in columns.items():
        v = F.col(frame.columns[0])
        parts.append(
            frame.filter(v.isNotNull())
            .agg(
                F.count(v).alias("n"),
                F.percentile_approx(v, list(probabilities), accuracy).alias("_q"),
            )
            .select(
                F.lit(name).alias("column_name"),
                "n",
                F.col("_q")[0].cast("long").alias("q25"),
                F.col("_q")[1].cast("long").alias("median"),
                F.col("_q")[2].cast("long").alias("q75"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- summary report -------------------------------------------------------------


class SummaryReport:
    """Shape, per-column numeric summaries, a per-group breakdown and highlights
    of a table read as text."""

    def __init__(self, df: DataFrame, by: str | None = None):
        self.df = read_as_text(df)
        self.by = by
        self.long = text_long(self.df)

    @cached_property
    def statistics(self) -> DataFrame:
        return written(column_statistics(self.long), "column-statistics")

    @cached_property
    def types(self) -> DataFrame:
        return infer_column_types(self.statistics)

    def numeric_columns(self) -> DataFrame:
        return self.types.filter(F.col("data_type") == "numeric").select("column_name")

    def numeric_summary(self) -> DataFrame:
        """count, sum, mean, median (middle or mean of two), min, max; 2 places."""
        nums = numeric_values(self.long, self.types)
        medians = quantile_columns(exact_quantiles(nums, "column_name", "number", [0.5]), "column_name", {0.5: "median"})
        return self.statistics.join(self.numeric_columns(), "column_name", "left_semi").join(medians, "column_name", "left").select(
            "column_name",
            F.col("numbers").alias("count"),
            *[round_half_up(c, 2).alias(c) for c in ("sum", "mean", "median", "min", "max")],
        )

    def group_summary(self, numeric_cols: list[str]) -> DataFrame:
        """Per group text (NULL is ``Unknown``): rows, and sum and mean of each
        numeric column over its parsed values (NULL when there are none)."""
        group = F.coalesce(F.col(self.by), F.lit("Unknown")).alias("group")
        aggs = [F.count(F.lit(1)).alias("count")]
        for c in numeric_cols:
            v = parse_number(c)
            aggs += [round_half_up(F.sum(v), 2).alias(f"{c}_sum"), round_half_up(F.avg(v), 2).alias(f"{c}_mean")]
        return self.df.groupBy(group).agg(*aggs)

    def highlights(self, summary: DataFrame | None = None) -> DataFrame:
        """'outlier' rows where the rounded max exceeds 3 x the rounded mean (and
        count > 10), then one 'shape' row when the table has rows and numeric columns."""
        s = summary if summary is not None else self.numeric_summary()
        outliers = s.filter((F.col("max") > F.col("mean") * 3) & (F.col("count") > 10)).select(
            F.lit("outlier").alias("kind"),
            "column_name",
            F.format_string("%s: max %s is more than 3x the mean %s", "column_name", "max", "mean").alias("text"),
        )
        long = (
            self.df.agg(F.count(F.lit(1)).alias("v"))
            .select(F.lit("rows").alias("k"), "v")
            .unionByName(s.agg(F.count(F.lit(1)).alias("v")).select(F.lit("numeric").alias("k"), "v"))
        )
        rows = F.coalesce(F.max(F.when(F.col("k") == "rows", F.col("v"))), F.lit(0))
        nums = F.coalesce(F.max(F.when(F.col("k") == "numeric", F.col("v"))), F.lit(0))
        shape = (
            long.agg(rows.alias("_rows"), nums.alias("_num"))
            .filter((F.col("_rows") > 0) & (F.col("_num") > 0))
            .select(
                F.lit("shape").alias("kind"),
                F.lit(None).cast("string").alias("column_name"),
                F.format_string(
                    "%d rows, %d columns, %d numeric",
                    F.col("_rows"),
                    F.lit(len(self.df.columns)),
                    F.col("_num"),
                ).alias("text"),
            )
        )
        return outliers.unionByName(shape)

    def report(self, summary: DataFrame | None = None, highlights: DataFrame | None = None) -> DataFrame:
        """One row: total rows, columns, numeric columns and highlights, from
        written copies of the numeric summary and the highlights if given."""
        summary = self.numeric_summary() if summary is None else summary
        highlights = self.highlights(summary) if highlights is None else highlights
        return self.df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            "total_rows",
            F.lit(len(self.df.columns)).cast("int").alias("total_columns"),
            summary.agg(F.count(F.lit(1)).cast("int")).scalar().alias("numeric_columns"),
            highlights.agg(F.count(F.lit(1)).cast("int")).scalar().alias("highlight_count"),
        )
