"""Queries for classification metrics and trends over stored outcomes and matrix messages."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag import config
from truthlag.config import ReportConfig
from truthlag.functions.metrics import CLASS_METRICS, OVERALL_METRICS, column_name
from truthlag.functions.times import FIVE_MINUTES, HOUR, QUARTER_HOUR
from truthlag.operators import metrics, statistics, trends
from truthlag.operators.matrices import CELL_KEYS, WINDOW_KEYS
from truthlag.operators.records import valid_outcomes
from truthlag.plans import inputs
from truthlag.sources.tables import read_table

REPORTS_FILE = Path(__file__).with_name("reports.json")

_BY_WINDOW = ("window_start",)
_BY_MESSAGE = ("message_id",)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest counts per producer, 15-minute window and class."""
    keys = "producer_id", "window_start"
    cells = inputs.outcome_cells(spark, data_dir, QUARTER_HOUR, by=["producer_id"])
    counts = metrics.class_counts(cells, keys)
    return counts.select(*keys, "class_key", "tp", "fp", "fn", "tn", "total", "classes")


def metrics_long(
    spark: SparkSession, data_dir: str, config_file: Path = REPORTS_FILE
) -> DataFrame:
    """Compute configured metrics per 15-minute window, in long format for dashboards and logs."""
    names = config.load(ReportConfig, config_file).long
    cells = inputs.outcome_cells(spark, data_dir, QUARTER_HOUR)
    return metrics.metrics_as_rows(cells, WINDOW_KEYS, names)


def metric_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every supported metric per hour of outcomes, to help choose which to publish."""
    cells = inputs.outcome_cells(spark, data_dir, HOUR)
    return metrics.metrics_as_rows(
        cells, WINDOW_KEYS, [*CLASS_METRICS, *OVERALL_METRICS]
    )


def metric_maps(
    spark: SparkSession, data_dir: str, config_file: Path = REPORTS_FILE
) -> DataFrame:
    """Compute configured metrics per rollup message, with one snake-case map column per metric."""
    names = config.load(ReportConfig, config_file).maps
    maps = metrics.message_metrics(
        read_table(spark, data_dir, "rollup_messages"), names
    )
    return maps.toDF(*map(column_name, maps.columns))


def class_rate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, specificity, precision, error rates, F1 and MCC per 5-minute window."""
    names = "TPR", "TNR", "PPV", "NPV", "FPR", "FNR", "F1", "MCC"
    cells = inputs.outcome_cells(spark, data_dir, FIVE_MINUTES)
    return metrics.class_metrics(
        cells, _BY_WINDOW, **{name.lower(): name for name in names}
    )


def class_diagnostic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnostic metrics per class and 15-minute window from merged partial matrices."""
    return metrics.class_metrics(
        inputs.merged_cells(spark, data_dir, QUARTER_HOUR),
        _BY_WINDOW,
        plr="PLR",
        nlr="NLR",
        dor="DOR",
        informedness="BM",
        markedness="MK",
        jaccard="J",
        balanced_accuracy="AUC",
    )


def overall_accuracy_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and Cohen's kappa per 5-minute window, with 95% confidence intervals."""
    cells = inputs.outcome_cells(spark, data_dir, FIVE_MINUTES)
    return statistics.accuracy_and_kappa(cells, _BY_WINDOW)


def averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro, weighted and micro precision, recall and F1 per 15-minute window."""
    cells = inputs.outcome_cells(spark, data_dir, QUARTER_HOUR)
    return statistics.class_averages(cells, _BY_WINDOW)


def agreement_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement between labels and predictions per rollup matrix."""
    coefficients = metrics.overall_metrics(
        inputs.rollup_cells(spark, data_dir),
        _BY_MESSAGE,
        scott_pi="PI",
        gwet_ac1="AC1",
        bennett_s="S",
        krippendorff_alpha="Alpha",
        bangdiwala_b="B",
    )
    return coefficients.drop("correct", "classes")


def association_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between actual and predicted classes per rollup matrix."""
    measures = metrics.overall_metrics(
        inputs.rollup_cells(spark, data_dir),
        _BY_MESSAGE,
        chi_squared="Chi_Squared",
        cramers_v="V",
        pearson_c="C",
        overall_mcc="Overall_MCC",
    )
    return measures.drop("correct")


def information_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and predicted class entropies and mutual information per 15-minute window."""
    measures = metrics.overall_metrics(
        inputs.merged_cells(spark, data_dir, QUARTER_HOUR),
        _BY_WINDOW,
        reference_entropy="ReferenceEntropy",
        response_entropy="ResponseEntropy",
        joint_entropy="JointEntropy",
        conditional_entropy="ConditionalEntropy",
        mutual_information="MutualInformation",
        relative_information="RCI",
    )
    return measures.filter("n > 0").drop("correct", "classes")


def accuracy_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the model beats the majority-class baseline in each rollup matrix."""
    return statistics.compare_to_majority_baseline(
        inputs.rollup_cells(spark, data_dir), _BY_MESSAGE
    )


def aickin_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Aickin's alpha, a chance-corrected agreement measure, per producer."""
    outcomes = valid_outcomes(read_table(spark, data_dir, "outcomes"))
    cells = outcomes.groupBy("producer_id", *CELL_KEYS).agg(F.count("*").alias("n"))
    return statistics.fit_aickin_alpha(cells, ["producer_id"])


def bootstrap_macro_f1(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute macro F1 per 15-minute window with a 95% bootstrap interval."""
    cells = inputs.outcome_cells(spark, data_dir, QUARTER_HOUR)
    return statistics.macro_f1_intervals(cells, _BY_WINDOW, seed=seed)


def cumulative_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's cumulative recall and precision at every 5-minute window."""
    return trends.cumulative_counts(inputs.outcome_cells(spark, data_dir, FIVE_MINUTES))


def accuracy_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 5-minute windows below 70% accuracy, each with its most misclassified class."""
    return trends.find_incidents(inputs.outcome_cells(spark, data_dir, FIVE_MINUTES))


def class_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each 15-minute window's actual and predicted class drift from the preceding hour."""
    cells = inputs.outcome_cells(spark, data_dir, QUARTER_HOUR)
    return trends.class_mix_divergence(cells, QUARTER_HOUR, baseline=HOUR)
