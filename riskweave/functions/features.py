"""Feature expressions shared by training and serving.

Every function returns a ``Column`` built from Spark built-ins, so one
definition serves batch tables and streams alike and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.schemas import CHECKED_NUMBERS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_to(orig: str | Column = "nameOrig", dest: str | Column = "nameDest") -> Column:
    """Sender-recipient kind: CC, CM, MC, MM or null.

    The test is case-sensitive containment anywhere in the name, tried in
    the order CC, CM, MC, MM, so a name holding both letters counts as a
    customer. A null name makes every test fail (three-valued AND), and a
    name with neither capital letter gives null.
    """
    o, d = _col(orig), _col(dest)
    oc, om = o.contains("C"), o.contains("M")
    dc, dm = d.contains("C"), d.contains("M")
    return (
        F.when(oc & dc, F.lit("CC"))
        .when(oc & dm, F.lit("CM"))
        .when(om & dc, F.lit("MC"))
        .when(om & dm, F.lit("MM"))
        .otherwise(F.lit(None).cast("string"))
    )


def hour_of_day(step: str | Column = "step") -> Column:
    """``step % 24`` keeping the sign of ``step`` (-1 stays -1); null for null."""
    return _col(step) % F.lit(24)


def label_of(is_fraud: str | Column = "isFraud") -> Column:
    """The training label: ``isFraud`` as a double, null when it is not a number."""
    return _col(is_fraud).try_cast("double")


def is_bad_number(c: str | Column) -> Column:
    """True when a numeric feature is null or NaN. Infinity is a valid value."""
    x = _col(c)
    return x.isNull() | F.isnan(x.cast("double"))


def has_bad_number(cols: Sequence[str] = CHECKED_NUMBERS) -> Column:
    """True when any of ``cols`` is null or NaN (the rows assembly drops)."""
    out = F.lit(False)
    for c in cols:
        out = out | is_bad_number(c)
    return out


def first_bad_number(cols: Sequence[str] = CHECKED_NUMBERS) -> Column:
    """Name of the first column in ``cols`` that is null or NaN, else null."""
    out = F.when(is_bad_number(cols[0]), F.lit(cols[0]))
    for c in cols[1:]:
        out = out.when(is_bad_number(c), F.lit(c))
    return out


def bad_number_count(cols: Sequence[str] = CHECKED_NUMBERS) -> Column:
    """How many of ``cols`` are null or NaN, as an integer."""
    total = F.lit(0)
    for c in cols:
        total = total + is_bad_number(c).cast("int")
    return total.cast("int")
