"""Hypothesis tests and experiment sizing as DataFrame transforms.

Each test is one distributed aggregation (counts, means, variances per
segment) followed by column arithmetic on the aggregated rows, so any number
of segments is tested at once and no input row reaches the driver.

Rounding: statistics 4 places, p-values 6; ``significant`` compares the
unrounded p-value with alpha. The ``*_approx`` p-values use the normal
approximation of the Student t distribution (exact normal above 30 degrees of
freedom); ``compare_groups`` and ``ab_analysis`` use exact distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import two_sided_normal_p, two_sided_t_p
from ..functions.exprs import normal_cdf_as, round_half_up, t_cdf_approx
from ..functions.joins import join_null_safe

INSUFFICIENT = "insufficient data"


def _effect_label(d: F.Column) -> F.Column:
    a = F.abs(d)
    return (
        F.when(a >= 0.8, "large").when(a >= 0.5, "medium").when(a >= 0.2, "small").otherwise("negligible")
    )


def welch_ttest(
    df: DataFrame, arm: str, value: str, by: list[str] | None = None, alpha: float = 0.05
) -> DataFrame:
    """Welch two-sample t-test of ``value`` between ``arm`` true (a) and false (b)."""
    by = list(by or [])
    units = df.filter(F.col(arm).isNotNull() & F.col(value).isNotNull())
    a, b = F.col(arm), ~F.col(arm)
    v = F.col(value).cast("double")
    g = units.groupBy(*by) if by else units.groupBy()
    agg = g.agg(
        F.count_if(a).alias("n_a"),
        F.avg(F.when(a, v)).alias("_ma"),
        F.var_samp(F.when(a, v)).alias("_va"),
        F.count_if(b).alias("n_b"),
        F.avg(F.when(b, v)).alias("_mb"),
        F.var_samp(F.when(b, v)).alias("_vb"),
    )
    sa, sb = F.col("_va") / F.col("n_a"), F.col("_vb") / F.col("n_b")
    se = F.sqrt(sa + sb)
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (se > 0)
    diff = F.col("_ma") - F.col("_mb")
    t = diff / se
    dof = (sa + sb) * (sa + sb) / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1))
    p = F.lit(2.0) * (F.lit(1.0) - t_cdf_approx(F.abs(t), dof))
    pooled_sd = F.sqrt((F.col("_va") + F.col("_vb")) / 2.0)
    d = F.when(pooled_sd == 0, F.lit(0.0)).otherwise(diff / pooled_sd)

    def keep(c: F.Column) -> F.Column:
        return F.when(ok, c)

    return agg.select(
        *by,
        "n_a",
        keep(round_half_up("_ma", 4)).alias("mean_a"),
        keep(round_half_up(F.sqrt("_va"), 4)).alias("std_a"),
        "n_b",
        keep(round_half_up("_mb", 4)).alias("mean_b"),
        keep(round_half_up(F.sqrt("_vb"), 4)).alias("std_b"),
        keep(round_half_up(t, 4)).alias("t_statistic"),
        keep(round_half_up(dof, 2)).alias("df"),
        keep(round_half_up(p, 6)).alias("p_value"),
        keep(p < alpha).alias("significant"),
        keep(round_half_up(d, 4)).alias("cohens_d"),
        keep(_effect_label(d)).alias("effect_size"),
        keep(round_half_up(diff - se * 1.96, 4)).alias("ci_low"),
        keep(round_half_up(diff + se * 1.96, 4)).alias("ci_high"),
        F.when(~ok, F.lit(INSUFFICIENT)).alias("error"),
    )


def paired_ttest(
    df: DataFrame, a: str, b: str, by: list[str] | None = None, alpha: float = 0.05
) -> DataFrame:
    """Paired t-test of a - b over complete pairs (incomplete rows dropped)."""
    by = list(by or [])
    pairs = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        *by, (F.col(a).cast("double") - F.col(b).cast("double")).alias("_d")
    )
    g = pairs.groupBy(*by) if by else pairs.groupBy()
    agg = g.agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("_d").alias("_m"), F.stddev_samp("_d").alias("_s")
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_s") > 0)
    t = F.col("_m") / (F.col("_s") / F.sqrt(F.col("n_pairs").cast("double")))
    dof = F.col("n_pairs") - 1
    p = F.lit(2.0) * (F.lit(1.0) - t_cdf_approx(F.abs(t), dof))

    def keep(c: F.Column) -> F.Column:
        return F.when(ok, c)

    return agg.select(
        *by,
        "n_pairs",
        keep(round_half_up("_m", 4)).alias("mean_difference"),
        keep(round_half_up("_s", 4)).alias("std_difference"),
        keep(round_half_up(t, 4)).alias("t_statistic"),
        keep(dof.cast("long")).alias("df"),
        keep(round_half_up(p, 6)).alias("p_value"),
        keep(p < alpha).alias("significant"),
        keep(round_half_up(F.col("_m") / F.col("_s"), 4)).alias("cohens_d"),
        F.when(~ok, F.lit(INSUFFICIENT)).alias("error"),
    )


def proportion_ztest(
    df: DataFrame, arm: str, success: str, by: list[str] | None = None, alpha: float = 0.05
) -> DataFrame:
    """Pooled two-proportion z-test of arm a (``arm`` false) against b (true).

    z is for rate_a - rate_b; lift is (rate_b - rate_a) / rate_a, 0 when
    rate_a is 0. An empty arm or a zero standard error gives an error and NULL statistics.
    """
    by = list(by or [])
    units = df.filter(F.col(arm).isNotNull())
    a, b = ~F.col(arm), F.col(arm)
    s = F.coalesce(F.col(success), F.lit(False))
    g = units.groupBy(*by) if by else units.groupBy()
    agg = g.agg(
        F.count_if(a & s).alias("successes_a"),
        F.count_if(a).alias("trials_a"),
        F.count_if(b & s).alias("successes_b"),
        F.count_if(b).alias("trials_b"),
    )
    ra = F.try_divide(F.col("successes_a").cast("double"), F.col("trials_a").cast("double"))
    rb = F.try_divide(F.col("successes_b").cast("double"), F.col("trials_b").cast("double"))
    pooled = F.try_divide(F.col("successes_a") + F.col("successes_b"), F.col("trials_a") + F.col("trials_b"))
    spread = F.try_divide(F.lit(1.0), F.col("trials_a")) + F.try_divide(F.lit(1.0), F.col("trials_b"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * spread)
    ok = F.coalesce(se > 0, F.lit(False))
    z = F.try_divide(ra - rb, se)
    p = F.lit(2.0) * (F.lit(1.0) - normal_cdf_as(F.abs(z)))
    lift = F.when(ra == 0, F.lit(0.0)).otherwise(F.try_divide(rb - ra, ra))

    def keep(c: F.Column) -> F.Column:
        return F.when(ok, c)

    return agg.select(
        *by,
        "successes_a",
        "trials_a",
        round_half_up(ra, 4).alias("rate_a"),
        "successes_b",
        "trials_b",
        round_half_up(rb, 4).alias("rate_b"),
        keep(round_half_up(z, 4)).alias("z_statistic"),
        keep(round_half_up(p, 6)).alias("p_value"),
        keep(p < alpha).alias("significant"),
        keep(round_half_up(lift, 4)).alias("lift"),
        F.when(~ok, F.lit("zero standard error")).alias("error"),
    )


def chi_square(
    df: DataFrame, row: str, col: str, by: list[str] | None = None, alpha: float = 0.05, weight: str | None = None
) -> DataFrame:
    """Chi-square test of independence of two categorical columns.

    Works from the non-empty cells only: with e = r x c / N over the full grid,
    sum((o - e)^2 / e) = N (sum(o^2 / (r c)) - 1), so no dense grid is built.
    The p-value is the Wilson-Hilferty normal approximation, 1 when df is 0.
    """
    by = list(by or [])
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    cells = df.groupBy(*by, row, col).agg(F.sum(w).alias("_o"))
    rows = cells.groupBy(*by, row).agg(F.sum("_o").alias("_rsum"))
    cols = cells.groupBy(*by, col).agg(F.sum("_o").alias("_csum"))
    # NULL categories are categories: marginals join NULL-safe.
    j = join_null_safe(join_null_safe(cells, rows, [*by, row]), cols, [*by, col])
    g = j.groupBy(*by) if by else j.groupBy()
    agg = g.agg(
        F.sum("_o").alias("n"),
        F.sum(F.col("_o") * F.col("_o") / (F.col("_rsum") * F.col("_csum"))).alias("_s"),
        # Wrapped in a struct so that a NULL category is counted too.
        F.count_distinct(F.struct(F.col(row))).alias("_R"),
        F.count_distinct(F.struct(F.col(col))).alias("_C"),
    )
    chi2 = F.col("n") * (F.col("_s") - 1.0)
    dof = (F.col("_R") - 1) * (F.col("_C") - 1)
    k = F.lit(2.0) / (dof * 9.0)
    z = (F.pow(chi2 / dof, 1.0 / 3.0) - (F.lit(1.0) - k)) / F.sqrt(k)
    p = F.when(dof == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - normal_cdf_as(z)))
    vden = F.col("n") * (F.least("_R", "_C") - 1)
    v = F.when(vden > 0, F.sqrt(F.greatest(chi2, F.lit(0.0)) / vden)).otherwise(F.lit(0.0))
    return agg.select(
        *by,
        round_half_up(chi2, 4).alias("chi2_statistic"),
        dof.cast("long").alias("df"),
        round_half_up(p, 6).alias("p_value"),
        (p < alpha).alias("significant"),
        round_half_up(v, 4).alias("cramers_v"),
        F.col("n").cast("long").alias("n"),
    )


def compare_groups(
    df: DataFrame, arm: str, value: str, by: list[str] | None = None, alpha: float = 0.05
) -> DataFrame:
    """Pooled-variance t-test with an exact Student t p-value; Cohen's d uses the
    population standard deviations. NULL statistics when a side has fewer
    than two values or the denominator is 0."""
    by = list(by or [])
    units = df.filter(F.col(arm).isNotNull() & F.col(value).isNotNull())
    a, b = F.col(arm), ~F.col(arm)
    v = F.col(value).cast("double")
    g = units.groupBy(*by) if by else units.groupBy()
    agg = g.agg(
        F.count_if(a).alias("_na"),
        F.avg(F.when(a, v)).alias("_ma"),
        F.var_samp(F.when(a, v)).alias("_va"),
        F.var_pop(F.when(a, v)).alias("_pa"),
        F.count_if(b).alias("_nb"),
        F.avg(F.when(b, v)).alias("_mb"),
        F.var_samp(F.when(b, v)).alias("_vb"),
        F.var_pop(F.when(b, v)).alias("_pb"),
    )
    na, nb = F.col("_na"), F.col("_nb")
    sp2 = ((na - 1) * F.col("_va") + (nb - 1) * F.col("_vb")) / (na + nb - 2)
    den = F.sqrt(sp2 * (F.lit(1.0) / na + F.lit(1.0) / nb))
    ok = (na >= 2) & (nb >= 2) & (den > 0)
    t = F.when(ok, (F.col("_ma") - F.col("_mb")) / den)
    dsd = F.sqrt((F.col("_pa") + F.col("_pb")) / 2.0)
    d = F.when(ok & (dsd > 0), (F.col("_ma") - F.col("_mb")) / dsd)
    out = agg.select(*by, t.alias("t_statistic"), (na + nb - 2).alias("_df"), d.alias("cohens_d"))
    p = two_sided_t_p(F.col("t_statistic"), F.col("_df"))
    return out.select(
        *by,
        "t_statistic",
        F.when(F.col("t_statistic").isNotNull(), p).alias("p_value"),
        "cohens_d",
    ).withColumn("significant", F.col("p_value") < alpha)


def ab_sample_size(
    df: DataFrame,
    success: str,
    by: list[str] | None = None,
    mde: float = 0.10,
    z_alpha: float = 1.959963985,
    z_power: float = 0.841621234,
) -> DataFrame:
    """Users needed per variant to detect a relative lift ``mde`` from each
    segment's own baseline rate; NULL when the baseline is 0 or 1."""
    by = list(by or [])
    g = df.groupBy(*by) if by else df.groupBy()
    agg = g.agg(F.avg(F.coalesce(F.col(success), F.lit(False)).cast("double")).alias("baseline_rate"))
    p = F.col("baseline_rate")
    n = F.lit(2.0) * p * (F.lit(1.0) - p) * (z_alpha + z_power) ** 2 / F.pow(p * mde, 2)
    return agg.select(
        *by,
        "baseline_rate",
        F.when((p > 0) & (p < 1), F.ceil(n)).cast("long").alias("required_per_variant"),
    )


def ab_analysis(
    df: DataFrame, arm: str, success: str, by: list[str] | None = None, alpha: float = 0.05
) -> DataFrame:
    """A/B readout with treatment = ``arm`` true: rates, relative lift, pooled z,
    exact normal p-value and a 95% interval for the difference. Unrounded.
    An empty arm leaves all that compares the arms NULL."""
    by = list(by or [])
    units = df.filter(F.col(arm).isNotNull())
    t_, c_ = F.col(arm), ~F.col(arm)
    s = F.coalesce(F.col(success), F.lit(False))
    g = units.groupBy(*by) if by else units.groupBy()
    agg = g.agg(
        F.count_if(c_).alias("_nc"),
        F.count_if(c_ & s).alias("_sc"),
        F.count_if(t_).alias("_nt"),
        F.count_if(t_ & s).alias("_st"),
    )
    cr = F.try_divide(F.col("_sc").cast("double"), F.col("_nc").cast("double"))
    tr = F.try_divide(F.col("_st").cast("double"), F.col("_nt").cast("double"))
    pooled = F.try_divide(F.col("_sc") + F.col("_st"), F.col("_nc") + F.col("_nt"))
    spread = F.try_divide(F.lit(1.0), F.col("_nc")) + F.try_divide(F.lit(1.0), F.col("_nt"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * spread)
    z = F.when(se > 0, F.try_divide(tr - cr, se))
    out = agg.select(
        *by,
        cr.alias("control_rate"),
        tr.alias("treatment_rate"),
        F.when(cr != 0, F.try_divide(tr - cr, cr)).alias("lift"),
        z.alias("z_statistic"),
        se.alias("_se"),
    )
    p = two_sided_normal_p(F.col("z_statistic"))
    diff = F.col("treatment_rate") - F.col("control_rate")
    return out.select(
        *by,
        "control_rate",
        "treatment_rate",
        "lift",
        "z_statistic",
        p.alias("p_value"),
        (p < alpha).alias("significant"),
        (diff - F.col("_se") * 1.96).alias("ci_low"),
        (diff + F.col("_se") * 1.96).alias("ci_high"),
    )


__all__ = [
    "ab_analysis",
    "ab_sample_size",
    "chi_square",
    "compare_groups",
    "paired_ttest",
    "proportion_ztest",
    "welch_ttest",
]
