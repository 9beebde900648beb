"""Catalogue of confusion matrix metrics, each defined as a SQL formula.

Formulas read the rows of ``truthlag.operators.metrics.class_counts``, one per matrix and class.
A per-class formula is an expression over one such row, and an overall formula is an aggregate
over the rows of one matrix. ``{NAME}`` references another formula. Undefined values are null.

Where a textbook formula subtracts nearly equal numbers, it is rearranged into sums of
non-negative terms, which avoids catastrophic cancellation when counts are in the billions.
"""

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from truthlag.functions.distributions import binomial_tail

DEFAULT_METRICS = ("ACC", "G", "DP", "CEN")

CLASS_METRICS = {
    # One-vs-rest counts.
    "TP": "double(tp)",
    "FP": "double(fp)",
    "FN": "double(fn)",
    "TN": "double(tn)",
    "POP": "double(total)",
    "P": "double(tp + fn)",
    "N": "double(tn + fp)",
    "TOP": "double(tp + fp)",
    "TON": "double(tn + fn)",
    "AM": "double(fp - fn)",
    "HD": "double(fp + fn)",
    # Rates.
    "ACC": "try_divide({TP} + {TN}, {POP})",
    "ERR": "try_divide({HD}, {POP})",
    "TPR": "try_divide({TP}, {P})",
    "FNR": "try_divide({FN}, {P})",
    "TNR": "try_divide({TN}, {N})",
    "FPR": "try_divide({FP}, {N})",
    "PPV": "try_divide({TP}, {TOP})",
    "FDR": "try_divide({FP}, {TOP})",
    "NPV": "try_divide({TN}, {TON})",
    "FOR": "try_divide({FN}, {TON})",
    "PRE": "try_divide({P}, {POP})",
    "PR": "{PRE}",
    "TOPR": "try_divide({TOP}, {POP})",
    "RACC": "{PRE} * {TOPR}",
    "RACCU": "pow({mean_share}, 2)",
    # Metrics combining precision and recall.
    "F1": "try_divide(2 * {TP}, {P} + {TOP})",
    "F2": "try_divide(5 * {TP}, 4 * {P} + {TOP})",
    "F05": "try_divide(5 * {TP}, {P} + 4 * {TOP})",
    "AGF": "sqrt({F2} * try_divide(5 * {TN}, {N} + 4 * {TON}))",
    "G": "try_divide({TP}, sqrt({P} * {TOP}))",
    "OOC": "{G}",
    "J": "try_divide({TP}, {TP} + {HD})",
    "OC": "try_divide({TP}, least({P}, {TOP}))",
    "BB": "try_divide({TP}, greatest({P}, {TOP}))",
    "ICSI": "{PPV} - {FNR}",
    "AUPR": "({PPV} + {TPR}) / 2",
    # Metrics combining recall and specificity.
    "AUC": "({TPR} + {TNR}) / 2",
    "BM": "{TPR} - {FPR}",
    "Y": "{BM}",
    "GI": "{BM}",
    "GM": "sqrt({TPR} * {TNR})",
    "AGM": "if({TPR} = 0, 0, try_divide({GM} * {POP} + {TN}, {POP} + {N}))",
    "IBA": "({TPR} + {FPR}) * {TPR} * {TNR}",
    "OP": "{ACC} - try_divide(abs({TNR} - {TPR}), {TNR} + {TPR})",
    "dInd": "hypot({FPR}, {FNR})",
    "sInd": "1 - {dInd} / sqrt(2)",
    # Diagnostic power and correlation.
    "PLR": "try_divide({TPR}, {FPR})",
    "NLR": "try_divide({FNR}, {TNR})",
    "DOR": "try_divide({PLR}, {NLR})",
    "DP": "sqrt(3) / pi() * log10(try_divide({TP} * {TN}, {FP} * {FN}))",
    "MK": "{PPV} - {FOR}",
    "MCC": "try_divide({covariance}, sqrt({P} * {N} * {TOP} * {TON}))",
    "Q": "try_divide({covariance}, {TP} * {TN} + {FP} * {FN})",
    "LS": "try_divide({PPV}, {PRE})",
    "BCD": "try_divide(abs({AM}), 2 * {POP})",
    # Information-theoretic metrics.
    "IS": "log2({LS})",
    "CEN": "if({HD} = 0, 0, ({HD} * log2({P} + {TOP}) - error_bits) / ({P} + {TOP}) / {cen_base})",
    "MCEN": "if({HD} = 0, 0, ({HD} * log2({P} + {FP}) - error_bits) / ({P} + {FP}) / {cen_base})",
}

# Also exposed as <name>_Macro: the macro average, or null if undefined for any class.
_MACRO_AVERAGED = ("ACC", "TPR", "TNR", "FPR", "FNR", "PPV", "NPV", "F1")

OVERALL_METRICS = {
    # Accuracy and its baselines.
    "Overall_ACC": "try_divide(sum({TP}), {n})",
    "HammingLoss": "try_divide(sum({FN}), {n})",
    "ZeroOneLoss": "sum({FN})",
    "SE": "sqrt(try_divide({Overall_ACC} * {HammingLoss}, {n}))",
    "NIR": "max({PRE})",
    "PValue": binomial_tail("sum({TP})", "{n}", "{NIR}"),
    "Overall_RACC": "sum({RACC})",
    "Overall_RACCU": "sum({RACCU})",
    "RR": "avg({TOP})",
    # Averages over classes.
    **{
        f"{name}_Macro": f"if(count({{{name}}}) = count(*), avg({{{name}}}), null)"
        for name in _MACRO_AVERAGED
    },
    "TPR_Micro": "{Overall_ACC}",
    "PPV_Micro": "{Overall_ACC}",
    "F1_Micro": "{Overall_ACC}",
    "FNR_Micro": "{HammingLoss}",
    "TNR_Micro": "try_divide(sum({TN}), sum({N}))",
    "FPR_Micro": "try_divide(sum({FP}), sum({N}))",
    "NPV_Micro": "try_divide(sum({TN}), sum({TON}))",
    "CBA": "if(count({BB}) = count(*), avg({BB}), null)",
    "CSI": "if(count({ICSI}) = count(*), avg({ICSI}), null)",
    "AUNU": "if(count({AUC}) = count(*), avg({AUC}), null)",
    "AUNP": "if(count({AUC}) = count(*), sum({AUC} * {PRE}), null)",
    # Chance-corrected agreement.
    "Kappa": "1 - try_divide({HammingLoss}, {chance_error})",
    "Kappa_SE": "try_divide({SE}, {chance_error})",
    "KappaNoPrevalence": "{Overall_ACC} - {HammingLoss}",
    "KappaUnbiased": "{PI}",
    "PI": "1 - try_divide({HammingLoss}, {pooled_chance_error})",
    "AC1": "1 - try_divide({HammingLoss}, 1 - {pooled_chance_error} / ({k} - 1))",
    "S": "1 - {HammingLoss} * {k} / ({k} - 1)",
    "Alpha": "1 - try_divide({HammingLoss} * (2 * {n} - 1), 2 * {n} * {pooled_chance_error})",
    "B": "try_divide(sum({TP} * {TP}), sum({P} * {TOP}))",
    # Association.
    "Overall_MCC": "try_divide(sum({covariance}), sqrt(sum({P} * {N}) * sum({TOP} * {TON})))",
    "DF": "pow({k} - 1, 2)",
    "Chi_Squared": "sum(row_chi_squared)",
    "Phi_Squared": "try_divide({Chi_Squared}, {n})",
    "V": "sqrt(try_divide({Phi_Squared}, max(classes) - 1))",
    "C": "sqrt({Phi_Squared} / ({Phi_Squared} + 1))",
    "LambdaA": "try_divide(sum(column_peak) - max({P}), {n} - max({P}))",
    "LambdaB": "try_divide(sum(row_peak) - max({TOP}), {n} - max({TOP}))",
    "ARI": (
        "try_divide(sum(row_squares) - {n} - {chance_pairs},"
        " ({actual_pairs} + {predicted_pairs}) / 2 - {chance_pairs})"
    ),
    # Information-theoretic metrics, in bits.
    "ReferenceEntropy": "sum({PRE} * log2(try_divide({POP}, {P})))",
    "ResponseEntropy": "sum({TOPR} * log2(try_divide({POP}, {TOP})))",
    "JointEntropy": "{ReferenceEntropy} + {ConditionalEntropy}",
    "ConditionalEntropy": "try_divide(sum({P} * log2({P}) - row_bits), {n})",
    "MutualInformation": "{ResponseEntropy} - {ConditionalEntropy}",
    "RCI": "try_divide({MutualInformation}, {ReferenceEntropy})",
    "CrossEntropy": "sum({PRE} * log2(try_divide({POP}, {TOP})))",
    "KL": "if(any({P} > 0 and {TOP} = 0), null, sum({PRE} * log2(try_divide({P}, {TOP}))))",
    "Overall_CEN": "sum({mean_share} * {CEN})",
    "Overall_MCEN": "try_divide(sum(({P} + {FP}) * {MCEN}), 2 * {n} - if({k} = 2, 0, sum({TP})))",
}

# Shared subexpressions. A single-class matrix is scored as if it had a second, empty class.
_TERMS = {
    "n": "max({POP})",
    "k": "greatest(max(classes), 2)",
    "covariance": "{TP} * {TN} - {FP} * {FN}",
    "mean_share": "try_divide({P} + {TOP}, 2 * {POP})",
    "cen_base": "log2(2 * (greatest(classes, 2) - 1))",
    "chance_error": "sum({PRE} * try_divide({TON}, {POP}))",
    "pooled_chance_error": "sum({mean_share} * try_divide({N} + {TON}, 2 * {POP}))",
    "actual_pairs": "sum({P} * ({P} - 1))",
    "predicted_pairs": "sum({TOP} * ({TOP} - 1))",
    "chance_pairs": "{actual_pairs} * try_divide({predicted_pairs}, {n} * ({n} - 1))",
}

_FORMULAS = CLASS_METRICS | OVERALL_METRICS | _TERMS


def check_metrics(names: Iterable[str]) -> None:
    """Reject an empty list and duplicate or unknown metric names before any data is read."""
    names = list(names)
    if not names or len(set(names)) < len(names):
        raise ValueError("name at least one metric, and each only once")
    if unknown := [
        name for name in names if name not in CLASS_METRICS | OVERALL_METRICS
    ]:
        known = ", ".join([*CLASS_METRICS, *OVERALL_METRICS])
        raise ValueError(f"unknown metrics: {', '.join(unknown)}; known are {known}")


def column_name(name: str) -> str:
    """Convert a metric name to its snake_case column name."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()


@cache
def formula(name: str) -> str:
    """Return a metric's SQL with all referenced formulas expanded recursively."""
    return re.sub(r"\{(\w+)\}", lambda match: f"({formula(match[1])})", _FORMULAS[name])


def metric_column(name: str) -> Column:
    """Return a metric as a Column: a row-level expression if per-class, an aggregate if overall."""
    check_metrics([name])
    return F.expr(formula(name))
