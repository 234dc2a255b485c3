"""Normal scores as Spark ``Column`` expressions.

Spark has no inverse normal CDF, so it is written out as Wichura's algorithm AS 241 (PPND16),
accurate to about 1e-16, entirely in built-in arithmetic so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# AS 241 (Wichura 1988, Applied Statistics 37(3), 477-484) coefficients, lowest degree first.
# Central region |u - 0.5| <= 0.425, polynomials in r = 0.180625 - (u - 0.5)^2.
CENTRAL_NUMERATOR = (
    3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
    13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
    33430.575583588128105, 2509.0809287301226727)
CENTRAL_DENOMINATOR = (
    1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
    21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
    5226.495278852545925)
# Tails with r = sqrt(-log(min(u, 1 - u))) <= 5, polynomials in r - 1.6.
NEAR_TAIL_NUMERATOR = (
    1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
    3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
    0.0227238449892691845833, 7.7454501427834140764e-4)
NEAR_TAIL_DENOMINATOR = (
    1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
    0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
    1.05075007164441684324e-9)
# Far tails, r > 5, polynomials in r - 5.
FAR_TAIL_NUMERATOR = (
    6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
    0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
    2.71155556874348757815e-5, 2.01033439929228813265e-7)
FAR_TAIL_DENOMINATOR = (
    1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
    7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
    2.04426310338993978564e-15)

# Hart's rational approximation of the upper tail (Computer Approximations, 1968, no. 5666), lowest
# degree first, for |x| below SPLIT; a continued fraction takes over beyond it.
TAIL_NUMERATOR = (
    220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383, 6.37396220353165,
    0.700383064443688, 0.0352624965998911)
TAIL_DENOMINATOR = (
    440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674, 86.7807322029461,
    16.064177579207, 1.75566716318264, 0.0883883476483184)
SPLIT = 7.07106781186547


def _horner(coefficients: Sequence[float], x: Column) -> Column:
    result = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        result = result * x + F.lit(c)
    return result


def inverse_normal_cdf(u: Column) -> Column:
    """Standard normal quantile of ``u`` in (0, 1); NULL outside it."""
    q = u - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(CENTRAL_NUMERATOR, r_central) / _horner(CENTRAL_DENOMINATOR, r_central)
    r = F.sqrt(-F.log(F.least(u, F.lit(1.0) - u)))
    near = _horner(NEAR_TAIL_NUMERATOR, r - F.lit(1.6)) / _horner(NEAR_TAIL_DENOMINATOR, r - F.lit(1.6))
    far = _horner(FAR_TAIL_NUMERATOR, r - F.lit(5.0)) / _horner(FAR_TAIL_DENOMINATOR, r - F.lit(5.0))
    tail = F.when(r <= F.lit(5.0), near).otherwise(far)
    tail = F.when(q < F.lit(0.0), -tail).otherwise(tail)
    return (F.when((u <= F.lit(0.0)) | (u >= F.lit(1.0)), F.lit(None).cast("double"))
            .when(F.abs(q) <= F.lit(0.425), central)
            .otherwise(tail))


def with_inverse_normal_cdf(df: DataFrame, u_col: str, out_col: str) -> DataFrame:
    """Add ``out_col = inverse_normal_cdf(u_col)`` with the shared terms staged as columns.

    ``q = u - 0.5``, the central argument and the tail argument ``r`` are each computed once
    per row in their own projection (Catalyst keeps a projection whose output is referenced
    several times), so the generated code stays small and compiles quickly. The polynomials
    are passed as SQL text, which keeps plan construction to a few calls.
    """
    u = f"`{u_col}`"
    staged = df.selectExpr(
        "*", f"{u} - 0.5D AS _inv_q", f"0.180625D - ({u} - 0.5D) * ({u} - 0.5D) AS _inv_c",
        f"sqrt(-ln(least({u}, 1.0D - {u}))) AS _inv_r")
    staged = staged.selectExpr("*", "_inv_r - 1.6D AS _inv_near", "_inv_r - 5.0D AS _inv_far")
    central = (f"_inv_q * ({_horner_sql(CENTRAL_NUMERATOR, '_inv_c')})"
               f" / ({_horner_sql(CENTRAL_DENOMINATOR, '_inv_c')})")
    near = (f"({_horner_sql(NEAR_TAIL_NUMERATOR, '_inv_near')})"
            f" / ({_horner_sql(NEAR_TAIL_DENOMINATOR, '_inv_near')})")
    far = (f"({_horner_sql(FAR_TAIL_NUMERATOR, '_inv_far')})"
           f" / ({_horner_sql(FAR_TAIL_DENOMINATOR, '_inv_far')})")
    tail = f"(CASE WHEN _inv_r <= 5.0D THEN {near} ELSE {far} END)"
    value = (f"CASE WHEN {u} <= 0.0D OR {u} >= 1.0D THEN CAST(NULL AS DOUBLE) "
             f"WHEN abs(_inv_q) <= 0.425D THEN {central} "
             f"WHEN _inv_q < 0.0D THEN -{tail} ELSE {tail} END")
    return staged.withColumn(out_col, F.expr(value)).drop(
        "_inv_q", "_inv_c", "_inv_r", "_inv_near", "_inv_far")


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function, accurate to about 1e-14."""
    z = F.abs(x)
    fraction = z + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = z + F.lit(k) / fraction
    near = _horner(TAIL_NUMERATOR, z) / _horner(TAIL_DENOMINATOR, z)
    tail = F.exp(-z * z / 2) * F.when(z < SPLIT, near).otherwise(F.lit(1 / math.sqrt(2 * math.pi)) / fraction)
    return F.when(x > 0, 1 - tail).otherwise(tail)


def rank_to_uniform(avg_rank: Column, n: Column) -> Column:
    """Map a 1-based tie-averaged rank among ``n`` values into (0, 1)."""
    return (avg_rank - F.lit(0.5)) / n


def gaussianize(avg_rank: Column, n: Column) -> Column:
    """Normal score of a tie-averaged rank: the inverse normal CDF of (rank - 0.5) / n."""
    return inverse_normal_cdf(rank_to_uniform(avg_rank, n))


def signed_power(x: Column, power: float = 1.5) -> Column:
    """``sign(x) * |x| ** power``: stresses the tails and keeps the sign."""
    return F.signum(x) * F.pow(F.abs(x), F.lit(power))


def _horner_sql(coefficients: Sequence[float], x: str) -> str:
    """Horner evaluation as SQL text; literals carry an exponent so they parse as doubles."""
    expr = f"{float(coefficients[-1]):.17e}"
    for c in reversed(coefficients[:-1]):
        expr = f"({expr}) * ({x}) + {float(c):.17e}"
    return expr


def inverse_normal_cdf_sql(u: str) -> str:
    """The same algorithm as a portable SQL expression over the SQL expression ``u``."""
    q = f"(({u}) - 0.5)"
    rc = f"(0.180625 - {q} * {q})"
    r = f"sqrt(-ln(least({u}, 1.0 - ({u}))))"
    central = (f"{q} * ({_horner_sql(CENTRAL_NUMERATOR, rc)})"
               f" / ({_horner_sql(CENTRAL_DENOMINATOR, rc)})")
    near = (f"({_horner_sql(NEAR_TAIL_NUMERATOR, f'{r} - 1.6')})"
            f" / ({_horner_sql(NEAR_TAIL_DENOMINATOR, f'{r} - 1.6')})")
    far = (f"({_horner_sql(FAR_TAIL_NUMERATOR, f'{r} - 5.0')})"
           f" / ({_horner_sql(FAR_TAIL_DENOMINATOR, f'{r} - 5.0')})")
    tail = f"(CASE WHEN {r} <= 5.0 THEN {near} ELSE {far} END)"
    return (f"(CASE WHEN ({u}) <= 0 OR ({u}) >= 1 THEN NULL "
            f"WHEN abs({q}) <= 0.425 THEN {central} "
            f"WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")
