"""Reference metric implementations on a dense confusion matrix with actual classes as rows."""

import numpy as np


def entropy(probs: np.ndarray) -> float:
    probs = probs[probs > 0]
    return -(probs * np.log2(probs)).sum()


def exact_binomial_tail(successes: float, trials: float, rate: float) -> float:
    """Return P(X >= successes), using the PMF recurrence within 12 standard deviations (plus 40)."""
    if rate in (0, 1):
        return float(successes <= trials * rate)
    mean = trials * rate
    half_width = 12 * np.sqrt(trials * rate * (1 - rate)) + 40
    counts = np.arange(
        max(0, int(mean - half_width)), min(trials, int(mean + half_width)) + 1
    )
    log_ratios = np.log((trials - counts[:-1]) / counts[1:] * rate / (1 - rate))
    log_terms = np.append(0, np.cumsum(log_ratios))
    terms = np.exp(log_terms - log_terms.max())
    return float(terms[counts >= successes].sum() / terms.sum())


def class_metrics(matrix: np.ndarray) -> dict[str, np.ndarray]:
    k = len(matrix)
    pop = np.full(len(matrix), matrix.sum())
    tp = np.diag(matrix)
    p = matrix.sum(axis=1)
    top = matrix.sum(axis=0)
    fn, fp, tn = p - tp, top - tp, pop - p - top + tp
    n, ton = tn + fp, tn + fn
    tpr = tp / p
    tnr = tn / n
    ppv = tp / top
    npv = tn / ton
    acc, gm = (tp + tn) / pop, np.sqrt(tpr * tnr)

    def f_score(beta, true_pos=tp, false_neg=fn, false_pos=fp):
        return (
            (1 + beta**2)
            * true_pos
            / ((1 + beta**2) * true_pos + beta**2 * false_neg + false_pos)
        )

    def confusion_entropy(totals):
        errors = matrix - np.diag(tp)
        entropies = [
            entropy(np.append(errors[i], errors[:, i]) / totals[i]) for i in range(k)
        ]
        return np.array(entropies) / np.log2(2 * (max(k, 2) - 1))

    counts = {
        "TP": tp,
        "FP": fp,
        "FN": fn,
        "TN": tn,
        "P": p,
        "N": n,
        "TOP": top,
        "TON": ton,
    }
    return counts | {
        "POP": pop,
        "AM": top - p,
        "HD": fp + fn,
        "ACC": acc,
        "ERR": 1 - acc,
        "TPR": tpr,
        "FNR": 1 - tpr,
        "TNR": tnr,
        "FPR": 1 - tnr,
        "PPV": ppv,
        "FDR": 1 - ppv,
        "NPV": npv,
        "FOR": 1 - npv,
        **dict.fromkeys(["PRE", "PR"], p / pop),
        "TOPR": top / pop,
        "RACC": top * p / pop**2,
        "RACCU": ((top + p) / (2 * pop)) ** 2,
        "F1": f_score(1),
        "F2": f_score(2),
        "F05": f_score(0.5),
        "AGF": np.sqrt(f_score(2) * f_score(0.5, tn, fp, fn)),
        "G": np.sqrt(ppv * tpr),
        "OOC": tp / np.sqrt(top * p),
        "J": tp / (top + p - tp),
        "OC": tp / np.minimum(top, p),
        "BB": tp / np.maximum(top, p),
        "ICSI": ppv + tpr - 1,
        "AUPR": (ppv + tpr) / 2,
        "AUC": (tpr + tnr) / 2,
        **dict.fromkeys(["BM", "Y", "GI"], tpr + tnr - 1),
        "GM": gm,
        "AGM": np.where(tpr == 0, 0, (gm + tnr * n / pop) / (1 + n / pop)),
        "IBA": (1 + tpr - tnr) * tpr * tnr,
        "OP": acc - abs(tnr - tpr) / (tnr + tpr),
        "dInd": np.sqrt((1 - tnr) ** 2 + (1 - tpr) ** 2),
        "sInd": 1 - np.sqrt(((1 - tnr) ** 2 + (1 - tpr) ** 2) / 2),
        "PLR": tpr / (1 - tnr),
        "NLR": (1 - tpr) / tnr,
        "DOR": np.where(tnr == 0, np.nan, tp * tn / (fp * fn)),
        "DP": np.sqrt(3)
        / np.pi
        * (np.log10(tpr / (1 - tpr)) + np.log10(tnr / (1 - tnr))),
        "MK": ppv + npv - 1,
        "MCC": (tp * tn - fp * fn) / np.sqrt(p * n * top * ton),
        "Q": (tp * tn - fp * fn) / (tp * tn + fp * fn),
        "LS": ppv / (p / pop),
        "BCD": abs(top - p) / (top + p).sum(),
        "IS": np.log2(ppv) - np.log2(p / pop),
        "CEN": confusion_entropy(p + top),
        "MCEN": confusion_entropy(p + top - tp),
    }


def overall_metrics(matrix: np.ndarray) -> dict[str, float]:
    by_class = class_metrics(matrix)
    k = max(len(matrix), 2)
    n = matrix.sum()
    total = {name: values.sum() for name, values in by_class.items()}
    actual = by_class["P"] / n
    predicted = by_class["TOP"] / n
    accuracy = total["TP"] / n
    mean = (actual + predicted) / 2
    std_error = np.sqrt(accuracy * (1 - accuracy) / n)
    expected = n * np.outer(actual, predicted)
    chi_squared = ((matrix - expected) ** 2 / expected)[expected > 0].sum()
    mutual_info = entropy(actual) + entropy(predicted) - entropy(matrix / n)

    def adjust_for_chance(chance, observed=accuracy):
        return (observed - chance) / (1 - chance)

    def count_pairs(counts):
        return (counts * (counts - 1) / 2).sum()

    actual_pairs = count_pairs(by_class["P"])
    predicted_pairs = count_pairs(by_class["TOP"])
    expected_pairs = actual_pairs * predicted_pairs / count_pairs(n)
    mcen_weights = (by_class["P"] + by_class["FP"]) / (2 * n - (k > 2) * total["TP"])
    macro_averaged = "ACC", "TPR", "TNR", "FPR", "FNR", "PPV", "NPV", "F1"
    return {
        **dict.fromkeys(
            ["Overall_ACC", "TPR_Micro", "PPV_Micro", "F1_Micro"], accuracy
        ),
        **dict.fromkeys(["HammingLoss", "FNR_Micro"], 1 - accuracy),
        **{f"{name}_Macro": by_class[name].mean() for name in macro_averaged},
        "ZeroOneLoss": n - total["TP"],
        "SE": std_error,
        "NIR": actual.max(),
        "PValue": exact_binomial_tail(total["TP"], n, actual.max()),
        "Overall_RACC": actual @ predicted,
        "Overall_RACCU": mean @ mean,
        "RR": n / len(matrix),
        "TNR_Micro": total["TN"] / (total["TN"] + total["FP"]),
        "FPR_Micro": total["FP"] / (total["TN"] + total["FP"]),
        "NPV_Micro": total["TN"] / (total["TN"] + total["FN"]),
        "CBA": by_class["BB"].mean(),
        "CSI": by_class["ICSI"].mean(),
        "AUNU": by_class["AUC"].mean(),
        "AUNP": by_class["AUC"] @ actual,
        "Kappa": adjust_for_chance(actual @ predicted),
        "Kappa_SE": std_error / (1 - actual @ predicted),
        "KappaNoPrevalence": 2 * accuracy - 1,
        **dict.fromkeys(["PI", "KappaUnbiased"], adjust_for_chance(mean @ mean)),
        "AC1": adjust_for_chance(mean @ (1 - mean) / (k - 1)),
        "S": adjust_for_chance(1 / k),
        "Alpha": adjust_for_chance(mean @ mean, accuracy + (1 - accuracy) / (2 * n)),
        "B": (by_class["TP"] ** 2).sum() / (by_class["P"] @ by_class["TOP"]),
        "Overall_MCC": (accuracy - actual @ predicted)
        / np.sqrt((1 - actual @ actual) * (1 - predicted @ predicted)),
        "DF": (k - 1) ** 2,
        "Chi_Squared": chi_squared,
        "Phi_Squared": chi_squared / n,
        "V": np.sqrt(chi_squared / n / (len(matrix) - 1)),
        "C": np.sqrt(chi_squared / (chi_squared + n)),
        "LambdaA": adjust_for_chance(actual.max(), matrix.max(axis=0).sum() / n),
        "LambdaB": adjust_for_chance(predicted.max(), matrix.max(axis=1).sum() / n),
        "ARI": (count_pairs(matrix) - expected_pairs)
        / ((actual_pairs + predicted_pairs) / 2 - expected_pairs),
        "ReferenceEntropy": entropy(actual),
        "ResponseEntropy": entropy(predicted),
        "JointEntropy": entropy(matrix / n),
        "ConditionalEntropy": entropy(matrix / n) - entropy(actual),
        "MutualInformation": mutual_info,
        "RCI": mutual_info / entropy(actual),
        "CrossEntropy": -(actual * np.log2(predicted))[predicted > 0].sum(),
        "KL": (actual * np.log2(actual / predicted))[actual > 0].sum(),
        "Overall_CEN": mean @ by_class["CEN"],
        "Overall_MCEN": mcen_weights @ by_class["MCEN"],
    }


def all_metrics(
    counts: dict[tuple[str, str], int],
) -> list[tuple[str, str, float | None]]:
    """Return (metric, class, value) rows from (actual, predicted) counts; undefined values are None."""
    classes = sorted({label for cell in counts for label in cell})
    matrix = np.array(
        [[counts.get((a, p), 0) for p in classes] for a in classes], dtype=float
    )
    with np.errstate(all="ignore"):
        rows = [(name, name, value) for name, value in overall_metrics(matrix).items()]
        for name, values in class_metrics(matrix).items():
            rows += [(name, key, value) for key, value in zip(classes, values)]
    return [
        (name, key, float(value) if np.isfinite(value) else None)
        for name, key, value in rows
    ]
