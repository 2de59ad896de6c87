"""Train/test split assignment."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_split(
    is_unlabelled: str, is_holdout: str, unlabelled_role: str = "unknown"
) -> Column:
    """Derive ``role`` from two SQL predicates: ``unlabelled_role``, else 'test', else 'train'."""
    return F.expr(
        f"CASE WHEN {is_unlabelled} THEN '{unlabelled_role}'"
        f" WHEN {is_holdout} THEN 'test' ELSE 'train' END AS role"
    )


# The last digit of a JAN is a check digit, so this gives an unbiased, deterministic 20% holdout.
HOLDOUT_JAN_CONDITION = "right(jan, 1) IN ('0', '5')"
