"""Exact classification and regression metrics, for any number of models in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import ORIGINS
from cohortlab.functions.text import is_finite
from cohortlab.operators.combining import join_lookup
from cohortlab.operators.distribution import approx_quantiles
from cohortlab.operators.ordering import running_totals
from cohortlab.workspace import materialise, measure

THRESHOLD = 0.5
CLASSIFIER_METRICS = ("roc_auc", "accuracy", "precision", "recall", "f1")
REGRESSOR_METRICS = ("mae", "rmse", "r2", "mae_raw", "rmse_raw", "mape_raw")
CLUSTER_METRICS = ("silhouette", "davies_bouldin", "n_clusters")

# Confusion matrix column names, indexed as [actual class][predicted class].
CONFUSION_MATRIX_LAYOUT = (("tn", "fp"), ("fn", "tp"))
CONFUSION_COLUMNS = (*CONFUSION_MATRIX_LAYOUT[0], *CONFUSION_MATRIX_LAYOUT[1])

# Avoids division by zero in MAPE when the actual net worth is 0.
_MAPE_EPSILON = 1e-8
# Approximating a class's scores with this many quantiles changes ROC-AUC by at most 1/800.
_AUC_QUANTILES = 400


def is_valid_classification(label_col: str, probability_col: str) -> Column:
    """Check that a logged prediction has a 0/1 label and a probability in [0, 1]."""
    return F.col(label_col).isin(0, 1) & F.col(probability_col).between(0, 1)


def is_valid_regression(actual_col: str, predicted_col: str) -> Column:
    """Check that a logged prediction has finite actual and predicted values."""
    return is_finite(F.col(actual_col)) & is_finite(F.col(predicted_col))


def _confusion_aggregates(label_col: str, predicted: Column) -> list[Column]:
    return [
        F.count_if(
            (F.col(label_col) == true_class) & (predicted == bool(pred_class))
        ).alias(name)
        for true_class, names in enumerate(CONFUSION_MATRIX_LAYOUT)
        for pred_class, name in enumerate(names)
    ]


def confusion_counts(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group."""
    return df.groupBy(*by).agg(
        *_confusion_aggregates(label_col, F.col(probability_col) > THRESHOLD)
    )


def confusion_cells(
    counts_df: DataFrame, by: Sequence[str], class_names: Sequence[str] = ORIGINS
) -> DataFrame:
    """Unpivot each group's confusion counts into one row per matrix cell."""
    cells = [
        F.struct(
            F.lit(class_names[true_class]).alias("actual_label"),
            F.lit(class_names[pred_class]).alias("predicted_label"),
            F.col(CONFUSION_MATRIX_LAYOUT[true_class][pred_class]).alias("n_rows"),
        )
        for true_class in (0, 1)
        for pred_class in (0, 1)
    ]
    return counts_df.select(*by, F.inline(F.array(*cells)))


def _class_metrics(pos_label: int) -> dict[str, Column]:
    """Return precision, recall, F1 and support for one class. Division by zero yields 0."""
    true_positives = F.col(CONFUSION_MATRIX_LAYOUT[pos_label][pos_label])
    support = true_positives + F.col(CONFUSION_MATRIX_LAYOUT[pos_label][1 - pos_label])
    n_predicted = true_positives + F.col(
        CONFUSION_MATRIX_LAYOUT[1 - pos_label][pos_label]
    )
    return {
        "precision": F.zeroifnull(F.try_divide(true_positives, n_predicted)),
        "recall": F.zeroifnull(F.try_divide(true_positives, support)),
        "f1": F.zeroifnull(F.try_divide(2 * true_positives, n_predicted + support)),
        "support": support,
    }


def _n_rows() -> Column:
    return F.expr("tn + fp + fn + tp")


def _accuracy() -> Column:
    return F.try_divide(F.expr("tn + tp"), _n_rows())


def class_report(
    counts_df: DataFrame, by: Sequence[str], class_names: Sequence[str] = ORIGINS
) -> DataFrame:
    """Build each group's classification report from its confusion counts.

    The report has a row for each class, accuracy, the macro average and the weighted average.
    """
    neg, pos = _class_metrics(0), _class_metrics(1)
    metric_names = ("precision", "recall", "f1")
    report = {
        class_names[0]: neg,
        class_names[1]: pos,
        "accuracy": {"f1": _accuracy()},
        "macro avg": {m: (neg[m] + pos[m]) / 2 for m in metric_names},
        "weighted avg": {
            m: F.try_divide(
                neg[m] * neg["support"] + pos[m] * pos["support"], _n_rows()
            )
            for m in metric_names
        },
    }
    report_rows = [
        F.struct(
            F.lit(row_name).alias("report_row"),
            *[
                metrics.get(m, F.lit(None)).cast("double").alias(m)
                for m in metric_names
            ],
            metrics.get("support", _n_rows()).alias("support"),
        )
        for row_name, metrics in report.items()
    ]
    return counts_df.select(*by, F.inline(F.array(*report_rows)))


def _aggregate_with_auc(
    score_counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ROC-AUC from the `positives` and `negatives` per `score`. Tied pairs count as 0.5."""
    cumulative_df = running_totals(
        measure(score_counts_df), by, ["score"], ["negatives"]
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_df.groupBy(*by).agg(
        *extra_aggs, F.try_divide(u_statistic, n_pairs).alias("roc_auc")
    )


def classifier_metrics(
    df: DataFrame,
    label_col: str,
    score: Column,
    by: Sequence[str],
    predicted: Column | None = None,
) -> DataFrame:
    """Compute ROC-AUC, accuracy, precision, recall, F1 and confusion counts per group.

    Class 1 is the positive class. `predicted` flags positive predictions and defaults to
    `score > 0.5`.
    """
    predicted = score > THRESHOLD if predicted is None else predicted
    score_counts_df = (
        df.groupBy(*by, score.alias("score"))
        .agg(*_confusion_aggregates(label_col, predicted))
        .withColumns({"positives": F.expr("tp + fn"), "negatives": F.expr("tn + fp")})
    )
    counts_df = _aggregate_with_auc(
        score_counts_df, by, *[F.sum(c).alias(c) for c in CONFUSION_COLUMNS]
    )
    metrics = {"n_rows": _n_rows(), "accuracy": _accuracy()} | _class_metrics(1)
    return counts_df.withColumns(metrics).select(
        *by, "n_rows", *CLASSIFIER_METRICS, *CONFUSION_COLUMNS
    )


def approx_roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Estimate each group's ROC-AUC to within 0.003 using per-class quantile sketches."""
    midpoints = [(i + 0.5) / _AUC_QUANTILES for i in range(_AUC_QUANTILES)]
    sketches_df = df.groupBy(*by, label_col).agg(
        F.count("*").alias("size"),
        approx_quantiles(score_col, midpoints).alias("scores"),
    )
    is_positive = F.col(label_col) == 1
    score_counts_df = (
        sketches_df.withColumn("score", F.explode("scores"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("size")).otherwise(0)).alias("n_positive"),
            F.max(F.when(~is_positive, F.col("size")).otherwise(0)).alias("n_negative"),
        )
    )
    return _aggregate_with_auc(
        score_counts_df, by, *[F.max(c).alias(c) for c in ("n_positive", "n_negative")]
    )


def mean_errors(actual: Column, predicted: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for MAE and RMSE."""
    error = actual - predicted
    return F.avg(F.abs(error)), F.sqrt(F.avg(error * error))


def _r2(actual: Column, predicted: Column) -> Column:
    """Return the R2 aggregate, which is null for fewer than two rows.

    For a constant target, R2 is 1 if every prediction is exact and 0 otherwise.
    """
    error = actual - predicted
    return (
        F.when(F.count("*") < 2, None)
        .when(F.min(actual) == F.max(actual), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - F.try_divide(F.avg(error * error), F.var_pop(actual)))
    )


def regressor_metrics(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute regression metrics per group on the log scale and the original scale (`_raw`)."""
    actual = F.col(actual_col)
    predicted = F.col(predicted_col)
    actual_raw = F.expm1(actual)
    predicted_raw = F.expm1(predicted)
    metrics = [
        *mean_errors(actual, predicted),
        _r2(actual, predicted),
        *mean_errors(actual_raw, predicted_raw),
        100
        * F.avg(
            F.abs(actual_raw - predicted_raw) / (F.abs(actual_raw) + _MAPE_EPSILON)
        ),
    ]
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *[
            metric.alias(name)
            for name, metric in zip(REGRESSOR_METRICS, metrics, strict=True)
        ],
    )


def actual_vs_predicted(
    df: DataFrame, id_col: str, actual_col: str, predicted_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the points of an actual vs. predicted plot, with each group's axis limits and R2."""
    points_df = materialise(df.select(id_col, *by, actual_col, predicted_col))
    group_stats_df = points_df.groupBy(*by).agg(
        F.min(F.least(actual_col, predicted_col)).alias("axis_low"),
        F.max(F.greatest(actual_col, predicted_col)).alias("axis_high"),
        _r2(F.col(actual_col), F.col(predicted_col)).alias("r2"),
    )
    return join_lookup(points_df, measure(group_stats_df), by, id_col)
