"""Modelling jobs on the district panel: profiling, encoding, scaling, power
transforms, least-squares, ridge and lasso fits, feature elimination,
cross-validation and scores.

The design matrix is the standardised numeric features plus 0/1 indicators of
the categorical columns (first level dropped); the target is the unit's serving
headcount.  Fits run on Gram matrices built in one distributed pass.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import linear, prep, profile
from areastats.plans.panel import MODELLING_PANEL_SQL, build_panel
from areastats.sources.tables import SCHEMAS, Tables
from areastats.sources.versions import replace_table, table_path

KEYS = ["years", "area_id", "race"]
TARGET = "total_num_officers"
FEATURES = ["officer_cnt", "officer_pct", "civilian_cnt", "community_pct", "allegations_pc_val"]
CATEGORICAL = ["years", "unit_name", "race"]
NUMERIC = ["years", "area_id", *FEATURES, TARGET]
RIDGE_ALPHA = 0.001
LASSO_ALPHA = 0.01
RIDGE_ALPHAS = [0.0001, 0.001, 0.005, 0.01, 0.03, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0]
LASSO_ALPHAS = [0.00005, 0.0001, 0.0005, 0.0008, 0.001, 0.005, 0.01, 0.05, 0.1]
TOP_TERMS = 11
SKEW_LIMIT = 0.5
FOLDS = 5
TEST_FRACTION = 0.2


@dataclass
class Design:
    """Panel rows with design columns added, plus the names needed to use them."""
    rows: DataFrame
    x_cols: list[str]


def categorical_view(panel: DataFrame) -> DataFrame:
    """The categorical columns as text (years included), keys kept under other names."""
    return panel.select(F.col("years").alias("_years"), "area_id", F.col("race").alias("_race"),
                        F.col("years").cast("string").alias("years"), "unit_name", "race",
                        TARGET)


def design(panel: DataFrame, fit_on: DataFrame | None = None, keep: tuple[str, ...] = ()) -> Design:
    """Standardised features and indicators of all kept levels, with means, deviations and
    levels taken from ``fit_on`` (the panel itself if not given).  Columns in ``keep`` stay."""
    fit_on = panel if fit_on is None else fit_on
    fit = prep.standard_scale_fit(fit_on, FEATURES)
    indicators = prep.indicator_columns(prep.one_hot_levels(categorical_view(fit_on), CATEGORICAL))
    rows = panel.select(*KEYS, *keep, F.col(TARGET).cast("double").alias(TARGET),
                        *[prep.scaled(c, *fit[c]).alias(c) for c in FEATURES],
                        *[F.coalesce((F.col(f).cast("string") == F.lit(level)).cast("double"),
                                     F.lit(0.0)).alias(name) for f, level, name in indicators])
    return Design(rows, FEATURES + [name for _, _, name in indicators])


def _panel_and_design(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Design]:
    panel = build_panel(spark, base_dir)
    return panel, design(panel)


def _terms(spark: SparkSession, names: list[str], b: float, w: np.ndarray) -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(names, w)] + [("intercept", float(b))]
    return spark.createDataFrame(rows, "term string, coef double")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, kind, row count and NULL count of every accused-officer column."""
    return profile.table_profile(Tables(spark, base_dir).officer_allegation)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count per complaint column."""
    return profile.null_profile(Tables(spark, base_dir).allegation)


def dedupe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bridge rows before and after dropping exact repeats."""
    return profile.duplicate_counts(Tables(spark, base_dir).allegation_area)


def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of accused-officer rows per finding and outcome value."""
    oa = Tables(spark, base_dir).officer_allegation
    return profile.value_shares(oa, ["recc_finding", "final_finding", "final_outcome"])


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bin histogram of investigation length in whole days."""
    oa = Tables(spark, base_dir).officer_allegation
    days = oa.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()) \
        .select(F.timestamp_diff("DAY", F.col("start_date"), F.col("end_date")).alias("days"))
    return profile.equal_width_histogram(days, "days", 20)


def split_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """All panel columns plus ``split`` ('train' or 'test', exactly ceil(20%) test)."""
    return prep.hash_split(build_panel(spark, base_dir), KEYS, TEST_FRACTION)


def hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel row keys labelled 'train' or 'test', reproducibly for any partitioning."""
    return split_panel(spark, base_dir).select(*KEYS, "split")


def kfold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows with a reproducible fold 0..4."""
    return prep.kfold_assign(build_panel(spark, base_dir), KEYS, FOLDS).select(*KEYS, "fold")


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_panel(spark, base_dir).filter(F.col("split") == "train").drop("split")


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric panel column."""
    return profile.describe_columns(build_panel(spark, base_dir), NUMERIC)


def boxplot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of each numeric panel column."""
    vals = profile.long_values(build_panel(spark, base_dir), NUMERIC)
    return profile.box_stats(vals, ["column"]).select(
        "column", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def boxplot_stats_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of the unit size within each level of each categorical column."""
    view = categorical_view(build_panel(spark, base_dir))
    vals = view.select(F.col(TARGET).cast("double").alias("y"),
                       *[F.col(c).cast("string").alias(c) for c in CATEGORICAL]) \
        .unpivot(["y"], CATEGORICAL, "feature", "level")
    return profile.box_stats(vals, ["feature", "level"], "y").select(
        "feature", "level", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def simple_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of the unit size on each numeric feature, with Pearson r."""
    panel = build_panel(spark, base_dir)
    vals = panel.select(F.col(TARGET).cast("double").alias("y"),
                        *[F.col(c).cast("double").alias(c) for c in FEATURES]) \
        .unpivot(["y"], FEATURES, "feature", "x").dropna()
    spread = F.var_pop("x") > 0
    return vals.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(spread, F.regr_slope("y", "x")).alias("slope"),
        F.when(spread, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(spread & (F.var_pop("y") > 0), F.corr("x", "y")).alias("r"))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the numeric panel columns, each pair once."""
    return profile.correlation_pairs(build_panel(spark, base_dir), [*FEATURES, TARGET])


def column_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-corrected skewness of each numeric column over the training rows."""
    return profile.column_skew(training_rows(spark, base_dir), NUMERIC)


def dominant_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical columns of the training rows where one value covers over 90%."""
    view = categorical_view(training_rows(spark, base_dir))
    return profile.dominant_values(view, ["unit_name", "race", "years"])


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of the kept levels of years, unit_name and race."""
    view = categorical_view(build_panel(spark, base_dir))
    out = prep.one_hot_long(view, ["_years", "area_id", "_race"], CATEGORICAL)
    return out.select(F.col("_years").alias("years"), "area_id", F.col("_race").alias("race"),
                      "feature", "level", "value")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised numeric features per panel row (mean 0, population variance 1)."""
    return prep.standard_scale_long(build_panel(spark, base_dir), KEYS, FEATURES)


def _boxcox_fit(panel: DataFrame) -> tuple[dict[str, float], dict[str, float | None]]:
    features = [c for c in FEATURES if c in panel.columns]
    skews = {r["column"]: r["skew"] for r in profile.column_skew(panel, features).collect()} if features else {}
    chosen = [c for c in features if skews.get(c) is not None and skews[c] > SKEW_LIMIT]
    return {c: skews[c] for c in chosen}, prep.boxcox_fit(panel, chosen)


def boxcox_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-Cox power of each skewed (skew > 0.5) feature; NULL when a value is <= 0."""
    skews, lambdas = _boxcox_fit(build_panel(spark, base_dir))
    rows = [(c, float(skews[c]), lambdas.get(c)) for c in skews]
    return spark.createDataFrame(rows, "feature string, skew double, lambda double")


def boxcox_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skewed features transformed with their fitted Box-Cox powers."""
    panel = build_panel(spark, base_dir)
    _, lambdas = _boxcox_fit(panel)
    return prep.boxcox_long(panel, KEYS, lambdas)


def ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of the unit size on the design."""
    _, d = _panel_and_design(spark, base_dir)
    g = linear.gram_matrices(d.rows, d.x_cols, TARGET)[None]
    b, w = linear.ols(g)
    return _terms(spark, d.x_cols, b, w)


def rfe_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive feature elimination keeping half of the design columns."""
    _, d = _panel_and_design(spark, base_dir)
    g = linear.gram_matrices(d.rows, d.x_cols, TARGET)[None]
    ranks = linear.rfe_ranks(g, len(d.x_cols) // 2)
    rows = [(name, int(r), r == 1) for name, r in zip(d.x_cols, ranks)]
    return spark.createDataFrame(rows, "feature string, rank int, selected boolean")


def ridge_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge coefficients (alpha 0.001) of the unit size on the design."""
    _, d = _panel_and_design(spark, base_dir)
    b, w = linear.ridge(linear.gram_matrices(d.rows, d.x_cols, TARGET)[None], RIDGE_ALPHA)
    return _terms(spark, d.x_cols, b, w)


def lasso_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso coefficients (alpha 0.01) of the unit size on the design."""
    _, d = _panel_and_design(spark, base_dir)
    b, w = linear.lasso(linear.gram_matrices(d.rows, d.x_cols, TARGET)[None], LASSO_ALPHA)
    return _terms(spark, d.x_cols, b, w)


def _penalty_scores(grams: dict, alphas: list[float], solver) -> list[tuple]:
    """``alpha, log1p_alpha, training score, held-out score, best`` over the folds in ``grams``."""
    scores = [(a, *linear.cv_scores(grams, lambda g, a=a: solver(g, a))) for a in alphas]
    best = max(scores, key=lambda s: (s[2], -s[0]))[0]
    return [(a, float(np.log1p(a)), train, test, a == best) for a, train, test in scores]


def _best_alpha(grams: dict, alphas: list[float], solver) -> float:
    return next(s[0] for s in _penalty_scores(grams, alphas, solver) if s[-1])


def _fold_grams(rows: DataFrame, x_cols: list[str]) -> dict:
    return linear.gram_matrices(prep.kfold_assign(rows, KEYS, FOLDS), x_cols, TARGET, "fold")


def _cv_curve(spark: SparkSession, base_dir: str, alphas: list[float], solver) -> DataFrame:
    _, d = _panel_and_design(spark, base_dir)
    return spark.createDataFrame(
        _penalty_scores(_fold_grams(d.rows, d.x_cols), alphas, solver),
        "alpha double, log1p_alpha double, mean_train_score double, mean_test_score double, best boolean")


def ridge_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validated ridge score curve and the best penalty."""
    return _cv_curve(spark, base_dir, RIDGE_ALPHAS, linear.ridge)


def lasso_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validated lasso score curve and the best penalty."""
    return _cv_curve(spark, base_dir, LASSO_ALPHAS, linear.lasso)


def _final_ridge(spark: SparkSession, base_dir: str):
    """Ridge with the cross-validated penalty, fitted on the training split."""
    _, d = _panel_and_design(spark, base_dir)
    best = _best_alpha(_fold_grams(d.rows, d.x_cols), RIDGE_ALPHAS, linear.ridge)
    split = prep.hash_split(d.rows, KEYS, TEST_FRACTION)
    grams = linear.gram_matrices(split, d.x_cols, TARGET, "split")
    b, w = linear.ridge(grams["train"], best)
    return split, grams, b, w, d


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R² and RMSE of the cross-validated ridge model on training and test rows."""
    _, grams, b, w, _ = _final_ridge(spark, base_dir)
    rows = [(s,) + linear.r2_rmse(grams[s], b, w) for s in ("train", "test") if s in grams]
    return spark.createDataFrame(rows, "split string, n bigint, r2 double, rmse double")


def residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-bin histogram of the model's residuals on the test rows."""
    split, _, b, w, d = _final_ridge(spark, base_dir)
    test = split.filter(F.col("split") == "test")
    resid = test.select((F.col(TARGET) - linear.prediction(b, w, d.x_cols)).alias("residual"))
    return profile.equal_width_histogram(resid, "residual", 20)


def top_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven ridge terms with the largest absolute coefficient."""
    _, d = _panel_and_design(spark, base_dir)
    b, w = linear.ridge(linear.gram_matrices(d.rows, d.x_cols, TARGET)[None], RIDGE_ALPHA)
    ranked = sorted(zip(d.x_cols, np.abs(w)), key=lambda t: (-t[1], t[0]))[:TOP_TERMS]
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, abs_coef double, rank int")


@dataclass
class SelectedFits:
    """Models on the features that elimination keeps, learned from training rows only."""
    rows: DataFrame                                        # design columns, keys and split
    ranks: list[tuple[str, int]]                           # feature, 1 if kept
    models: dict[str, tuple[float, float, np.ndarray]]     # name: alpha, intercept, slopes
    scores: list[tuple]                                    # model, split, n, R2, RMSE

    @property
    def kept(self) -> list[str]:
        return [name for name, rank in self.ranks if rank == 1]


def fit_selected(split: DataFrame) -> SelectedFits:
    """Keep half of the features by elimination, then fit ridge and lasso on them, each with
    the penalty that scores best over folds of the training rows.  A missing feature value
    counts as the training mean."""
    train = split.filter("split = 'train'")
    d = design(split, train, ("split",))
    rows = d.rows.fillna(0.0, subset=d.x_cols).checkpoint()
    folds = _fold_grams(rows.filter("split = 'train'"), d.x_cols)
    unseen = linear.gram_matrices(rows.filter("split = 'test'"), d.x_cols, TARGET)[None]
    ranks = linear.rfe_ranks(sum(folds.values()), len(d.x_cols) // 2)
    kept = [i for i, rank in enumerate(ranks) if rank == 1]
    folds = {fold: linear.sub_gram(g, kept) for fold, g in folds.items()}
    by_split = {"train": sum(folds.values()), "test": linear.sub_gram(unseen, kept)}
    models, scores = {}, []
    for name, alphas, solver in (("ridge", RIDGE_ALPHAS, linear.ridge), ("lasso", LASSO_ALPHAS, linear.lasso)):
        alpha = _best_alpha(folds, alphas, solver)
        b, w = solver(by_split["train"], alpha)
        models[name] = (alpha, b, w)
        scores += [(name, part, *linear.r2_rmse(g, b, w)) for part, g in by_split.items()]
    return SelectedFits(rows, list(zip(d.x_cols, ranks)), models, scores)


def selected_feature_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit size of every panel row as ridge and lasso predict it from the kept features.
    The tables selected_features (rank of each feature, 1 if kept) and
    selected_feature_scores (R2 and RMSE per model and split) are replaced."""
    fits = fit_selected(split_panel(spark, base_dir))
    replace_table(spark.createDataFrame(fits.ranks, "feature string, rank int"), table_path(spark, "selected_features"))
    replace_table(spark.createDataFrame(fits.scores, "model string, split string, n bigint, r2 double, rmse double"),
                  table_path(spark, "selected_feature_scores"))
    predicted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(alpha).alias("alpha"),
                 F.col(TARGET).cast("long").alias("actual"), linear.prediction(b, w, fits.kept).alias("prediction"))
        for name, (alpha, b, w) in fits.models.items()]))
    return fits.rows.select(*KEYS, "split", predicted.alias("_p")).select(*KEYS, "split", "_p.*")


def less_skewed(split: DataFrame) -> tuple[DataFrame, list[tuple[str, float, float]]]:
    """The panel with its skewed features brought close to a normal distribution, and
    ``feature, skew, power`` of those changed.  Skew and power come from the training rows; a
    feature with a NULL or a value of 0 or less in any row stays as it is."""
    usable = split.agg(*[F.min(F.coalesce(F.col(c) > 0, F.lit(False))).alias(c) for c in FEATURES]).first()
    skews, powers = _boxcox_fit(split.filter("split = 'train'").select(*[c for c in FEATURES if usable[c]]))
    changed = {c: power for c, power in powers.items() if power is not None}
    out = split.withColumns({c: prep.boxcox_value(F.col(c).cast("double"), F.lit(power)) for c, power in changed.items()})
    return out, [(c, float(skews[c]), power) for c, power in changed.items()]


def skew_corrected_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of ridge models of the unit size with features as they are and after a Box-Cox
    transform of the skewed ones, on training and unseen rows.

    Columns: features ('as_is' or 'boxcox'), split, alpha (best penalty over folds of the
    training rows), n, r2, rmse.  The table corrected_features (skew and power of every
    transformed feature) is replaced.
    """
    split = split_panel(spark, base_dir).checkpoint()
    corrected, changed = less_skewed(split)
    replace_table(spark.createDataFrame(changed, "feature string, skew double, power double"), table_path(spark, "corrected_features"))
    found = []
    for name, rows in (("as_is", split), ("boxcox", corrected)):
        d = design(rows, rows.filter("split = 'train'"), ("split",))
        folds = _fold_grams(d.rows.filter("split = 'train'"), d.x_cols)
        unseen = linear.gram_matrices(d.rows.filter("split = 'test'"), d.x_cols, TARGET)[None]
        alpha, train = _best_alpha(folds, RIDGE_ALPHAS, linear.ridge), sum(folds.values())
        b, w = linear.ridge(train, alpha)
        found += [(name, part, alpha, *linear.r2_rmse(g, b, w)) for part, g in (("train", train), ("test", unseen))]
    return spark.createDataFrame(found, "features string, split string, alpha double, n bigint, r2 double, rmse double")


def regression_report(spark: SparkSession, base_dir: str, correct_skew: bool = False) -> DataFrame:
    """The whole modelling job in one table of ``section, name, value`` rows: split sizes,
    skewed and dominated columns of the training rows, elimination ranks (1: kept), and the
    penalties and scores of the models on the kept features.  The panel is built once.

    ``correct_skew`` transforms skewed features first and adds a row ``boxcox_power`` for each.
    """
    split = split_panel(spark, base_dir)
    train = split.filter("split = 'train'").drop("split")
    modelled, changed = less_skewed(split) if correct_skew else (split, [])
    fits = fit_selected(modelled)
    found = [("rfe_rank", name, float(rank)) for name, rank in fits.ranks]
    found += [("boxcox_power", name, power) for name, _, power in changed]
    found += [("alpha", name, alpha) for name, (alpha, _, _) in fits.models.items()]
    for model, part, n, r2, rmse in fits.scores:
        found += [("split_rows", part, float(n))] if model == "ridge" else []
        found += [(f"{model}_r2", part, r2), (f"{model}_rmse", part, rmse)]
    skew = profile.column_skew(train, NUMERIC).select(F.lit("skew"), "column", "skew")
    shares = profile.dominant_values(categorical_view(train), ["unit_name", "race", "years"]).select(
        F.lit("top_share"), "column", "top_share")
    return spark.createDataFrame(found, "section string, name string, value double").union(skew).union(shares)


# Reference SQL (DuckDB) for the jobs above whose result is fixed, over views named
# after the tables.  Panel-based ones wrap the panel query as a subquery.
def _over_panel(body: str) -> str:
    return f"WITH panel AS ({MODELLING_PANEL_SQL})\n{body}"


def _null_profile_sql() -> str:
    cols = [f.name for f in SCHEMAS["allegation"].fields]
    counts = ", ".join(f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in cols)
    return f"""
SELECT "column", nulls, nulls > 0 AS any_null FROM (
  UNPIVOT (SELECT {counts} FROM allegation) ON {", ".join(cols)} INTO NAME "column" VALUE nulls)"""


NULL_PROFILE_SQL = _null_profile_sql()

DEDUPE_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM allegation_area)) AS BIGINT) AS rows_after,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM allegation_area)) AS BIGINT) AS removed
FROM allegation_area"""

VALUE_SHARES_SQL = """
WITH v AS (
  SELECT 'recc_finding' AS "column", recc_finding AS value FROM officer_allegation
  UNION ALL SELECT 'final_finding', final_finding FROM officer_allegation
  UNION ALL SELECT 'final_outcome', final_outcome FROM officer_allegation)
SELECT "column", value, CAST(count(*) AS BIGINT) AS count,
       count(*) / (SELECT count(*) FROM officer_allegation)::DOUBLE AS share
FROM v GROUP BY "column", value"""

HISTOGRAM_SQL = """
WITH d AS (SELECT CAST(datesub('day', start_date, end_date) AS DOUBLE) AS x FROM officer_allegation
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 20 AS w FROM d),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 0 ELSE least(floor((d.x - s.lo) / s.w), 19) END AS INT) AS bin,
             count(*) AS c FROM d, s GROUP BY 1)
SELECT g.bin::INT AS bin, s.lo + g.bin * s.w AS lo, s.lo + g.bin * s.w + s.w AS hi,
       CAST(coalesce(b.c, 0) AS BIGINT) AS count,
       CASE WHEN s.w > 0 THEN coalesce(b.c, 0) / (s.n * s.w) END AS density
FROM range(20) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin"""

DESCRIBE_COLUMNS_SQL = _over_panel("""
, v AS (UNPIVOT (SELECT years::DOUBLE AS years, area_id::DOUBLE AS area_id, officer_cnt::DOUBLE AS officer_cnt,
                        officer_pct, civilian_cnt::DOUBLE AS civilian_cnt, community_pct, allegations_pc_val,
                        total_num_officers::DOUBLE AS total_num_officers FROM panel)
        ON COLUMNS(*) INTO NAME "column" VALUE value)
SELECT "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v GROUP BY "column\"""")

SIMPLE_REGRESSION_SQL = _over_panel("""
, v AS (UNPIVOT (SELECT total_num_officers::DOUBLE AS y, officer_cnt::DOUBLE AS officer_cnt, officer_pct,
                        civilian_cnt::DOUBLE AS civilian_cnt, community_pct, allegations_pc_val FROM panel)
        ON officer_cnt, officer_pct, civilian_cnt, community_pct, allegations_pc_val
        INTO NAME feature VALUE x)
SELECT feature, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM v WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY feature""")

STANDARD_SCALE_SQL = _over_panel("""
, v AS (UNPIVOT (SELECT years, area_id, race, officer_cnt::DOUBLE AS officer_cnt, officer_pct,
                        civilian_cnt::DOUBLE AS civilian_cnt, community_pct, allegations_pc_val FROM panel)
        ON officer_cnt, officer_pct, civilian_cnt, community_pct, allegations_pc_val
        INTO NAME feature VALUE x),
s AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd FROM v GROUP BY feature)
SELECT v.years, v.area_id, v.race, v.feature,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (v.x - s.m) / s.sd END AS scaled
FROM v JOIN s USING (feature)""")

ONE_HOT_SQL = _over_panel("""
, v AS (UNPIVOT (SELECT years AS y_id, area_id, race AS r_id, years::VARCHAR AS years, unit_name, race FROM panel)
        ON years, unit_name, race INTO NAME feature VALUE val),
lv AS (SELECT feature, level FROM (
         SELECT feature, val AS level, row_number() OVER (PARTITION BY feature ORDER BY val) AS rk
         FROM (SELECT DISTINCT feature, val FROM v)) WHERE rk > 1),
rows AS (SELECT years AS y_id, area_id, race AS r_id, years::VARCHAR AS years, unit_name, race FROM panel)
SELECT r.y_id AS years, r.area_id, r.r_id AS race, lv.feature, lv.level,
       CASE WHEN (CASE lv.feature WHEN 'years' THEN r.years WHEN 'unit_name' THEN r.unit_name
                  ELSE r.race END) = lv.level THEN 1 ELSE 0 END AS value
FROM rows r CROSS JOIN lv""")


def _correlation_sql() -> str:
    cols = sorted([*FEATURES, TARGET])
    parts = []
    for a, b in itertools.combinations(cols, 2):
        parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
        AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM panel""")
    return _over_panel("\nUNION ALL\n".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()

_BOX = """
q AS (SELECT {keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals WHERE v IS NOT NULL GROUP BY {keys}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {fkeys}, f.q1, f.median, f.q3,
       min(CASE WHEN vals.v >= f.lo THEN vals.v END) AS lower_whisker,
       max(CASE WHEN vals.v <= f.hi THEN vals.v END) AS upper_whisker,
       CAST(count(CASE WHEN vals.v < f.lo OR vals.v > f.hi THEN 1 END) AS BIGINT) AS outliers
FROM vals JOIN f ON {on} WHERE vals.v IS NOT NULL
GROUP BY {fkeys}, f.q1, f.median, f.q3"""

BOXPLOT_STATS_SQL = _over_panel("""
, vals AS (UNPIVOT (SELECT years::DOUBLE AS years, area_id::DOUBLE AS area_id, officer_cnt::DOUBLE AS officer_cnt,
                           officer_pct, civilian_cnt::DOUBLE AS civilian_cnt, community_pct, allegations_pc_val,
                           total_num_officers::DOUBLE AS total_num_officers FROM panel)
           ON COLUMNS(*) INTO NAME "column" VALUE v),""" + _BOX.format(
    keys='"column"', fkeys='f."column"', on='vals."column" = f."column"'))

BOXPLOT_STATS_BY_GROUP_SQL = _over_panel("""
, vals AS (
  SELECT 'years' AS feature, years::VARCHAR AS level, total_num_officers::DOUBLE AS v FROM panel
  UNION ALL SELECT 'unit_name', unit_name, total_num_officers::DOUBLE FROM panel
  UNION ALL SELECT 'race', race, total_num_officers::DOUBLE FROM panel),""" + _BOX.format(
    keys="feature, level", fkeys="f.feature, f.level",
    on="vals.feature = f.feature AND vals.level IS NOT DISTINCT FROM f.level"))
