"""Column expressions over ``array<float>`` vectors, computed in double.

These stay inside the JVM (higher-order array functions), so they are the right tool
for per-row work and for small pair tables. Large all-pairs scoring uses the NumPy
block kernels in :mod:`vesper.operators.knn`, which agree with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Col = Column | str


def _c(x: Col) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_finite_vector(v: Col) -> Column:
    """True when every element is a finite number (no NaN, no infinity)."""
    return F.forall(_c(v), lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def dot(a: Col, b: Col) -> Column:
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x
    )


def sq_norm(a: Col) -> Column:
    return F.aggregate(_c(a), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))


def norm(a: Col) -> Column:
    return F.sqrt(sq_norm(a))


def l2(a: Col, b: Col) -> Column:
    return F.sqrt(
        F.aggregate(
            F.zip_with(_c(a), _c(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
            F.lit(0.0),
            lambda s, x: s + x,
        )
    )


def l1(a: Col, b: Col) -> Column:
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x.cast("double") - y.cast("double"))), F.lit(0.0), lambda s, x: s + x
    )


def cosine_similarity(a: Col, b: Col) -> Column:
    """Cosine similarity; 0 when either norm is 0."""
    den = norm(a) * norm(b)
    return F.when(den == 0, F.lit(0.0)).otherwise(dot(a, b) / den)


def cosine_distance(a: Col, b: Col) -> Column:
    """1 minus cosine similarity; 1 when either norm is 0."""
    return F.lit(1.0) - cosine_similarity(a, b)


def distance(metric: str, a: Col, b: Col) -> Column:
    """Distance under a named metric: cosine, euclidean, dot (negated) or manhattan."""
    m = metric.lower()
    if m == "cosine":
        return cosine_distance(a, b)
    if m in ("euclidean", "l2"):
        return l2(a, b)
    if m == "dot":
        return -dot(a, b)
    if m in ("manhattan", "l1"):
        return l1(a, b)
    raise ValueError(f"unknown metric {metric!r}")


def distance_by_metric_column(metric_col: Col, a: Col, b: Col) -> Column:
    """Distance where the metric name is itself a column (one metric per collection)."""
    m = F.lower(_c(metric_col))
    return (
        F.when(m == "cosine", cosine_distance(a, b))
        .when(m.isin("euclidean", "l2"), l2(a, b))
        .when(m == "dot", -dot(a, b))
        .when(m.isin("manhattan", "l1"), l1(a, b))
    )


def scale(a: Col, factor: float) -> Column:
    return F.transform(_c(a), lambda x: x.cast("double") * F.lit(factor))


def poincare_distance(a: Col, b: Col) -> Column:
    """Poincare-ball distance at curvature -1; infinite on the boundary."""
    diff = F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0),
        lambda s, x: s + x,
    )
    den = (F.lit(1.0) - sq_norm(a)) * (F.lit(1.0) - sq_norm(b))
    return F.when(den <= 0, F.lit(float("inf"))).otherwise(F.acosh(F.lit(1.0) + F.lit(2.0) * diff / den))
