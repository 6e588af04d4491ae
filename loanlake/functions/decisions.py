"""Decision flags, the approval ratio and the score risk band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The three decision words, matched exactly (case and spaces matter).
DECISIONS = ("approved", "rejected", "manual_review")


def decision_flags(decision: Column | str = "decision_status") -> dict[str, Column]:
    """0/1 columns ``is_approved``, ``is_rejected``, ``is_manual_review``; never null.

    A null or unknown decision gives 0 in all three, so the three counts of a group may
    add up to less than its row count.
    """
    d = F.col(decision) if isinstance(decision, str) else decision
    return {
        "is_approved": d.eqNullSafe(F.lit("approved")).cast("int"),
        "is_rejected": d.eqNullSafe(F.lit("rejected")).cast("int"),
        "is_manual_review": d.eqNullSafe(F.lit("manual_review")).cast("int"),
    }


def approval_ratio(approved: Column | str = "approved_amount",
                   requested: Column | str = "requested_amount") -> Column:
    """approved / requested as a double when requested > 0, else 0.0.

    The guard only looks at the denominator: a null approved amount over a positive
    request stays null, and a ratio above 1 is not clamped.
    """
    a = F.col(approved) if isinstance(approved, str) else approved
    r = F.col(requested) if isinstance(requested, str) else requested
    return F.when(r > 0, a.cast("double") / r.cast("double")).otherwise(F.lit(0.0))


def risk_band(score: Column | str) -> Column:
    """``low`` from 700, ``medium`` from 560, else ``high``; null for a null score."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= 700, F.lit("low")).when(s >= 560, F.lit("medium"))
            .when(s.isNotNull(), F.lit("high")))
