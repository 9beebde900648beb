"""Distribution functions that Spark lacks. Arguments and results are SQL expressions."""

_EXACT_TERMS = 200

# Coefficients of the normal tail polynomial, lowest power first (Abramowitz and Stegun, 26.2.19).
_NORMAL_TAIL_COEFFICIENTS = (
    0.0498673470,
    0.0211410061,
    0.0032776263,
    0.0000380036,
    0.0000488906,
    0.0000053830,
)


def normal_cdf(z: str) -> str:
    """Approximate the standard normal CDF to within 2e-7."""
    terms = (
        f"{coeff}D * pow(abs(z), {power})"
        for power, coeff in enumerate(_NORMAL_TAIL_COEFFICIENTS, 1)
    )
    return _let(
        "z", z, f"0.5 + sign(z) * (0.5 - 0.5 * pow(1 + {' + '.join(terms)}, -16))"
    )


def binomial_tail(successes: str, trials: str, prob: str) -> str:
    """Compute the binomial tail P(X >= successes) at a cost that does not grow with ``trials``.

    A short tail on either side is summed exactly. Otherwise the Camp-Paulson approximation is
    used, which is accurate to 1e-4 in that range.
    """
    tail = f"""case
        when b.k = 0 or b.p = 1 then 1D
        when b.p = 0 then 0D
        when b.n - b.k < {_EXACT_TERMS} then {_binomial_cdf("b.n - b.k", "b.n", "(1 - b.p)")}
        when b.k <= {_EXACT_TERMS} then 1 - {_binomial_cdf("b.k - 1", "b.n", "b.p")}
        else {_camp_paulson("b.k", "(b.n - b.k + 1)", "b.p")} end"""
    params = f"struct(double({successes}) as k, double({trials}) as n, {prob} as p)"
    return _let("b", params, f"if(b.p is null, null, greatest(0D, least(1D, {tail})))")


def _binomial_cdf(successes: str, trials: str, prob: str) -> str:
    """Sum the binomial PMF up to ``successes``, computing the terms recursively in log space."""
    return f"""reduce(
        sequence(0, int({successes})),
        struct(0D as total, {trials} * log1p(-{prob}) as log_term),
        (so_far, i) -> struct(
            so_far.total + exp(so_far.log_term) as total,
            so_far.log_term + ln(({trials} - i) / (i + 1) * {prob}) - log1p(-{prob}) as log_term),
        so_far -> so_far.total)"""


def _camp_paulson(a: str, b: str, x: str) -> str:
    """Approximate the beta CDF at x using the cube root of the corresponding F ratio."""
    cube_root = f"cbrt({b} * {x} / ({a} * (1 - {x})))"
    numerator = f"{cube_root} * (1 - 1 / (9 * {b})) - (1 - 1 / (9 * {a}))"
    return normal_cdf(
        f"({numerator}) / sqrt(pow({cube_root}, 2) / (9 * {b}) + 1 / (9 * {a}))"
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
