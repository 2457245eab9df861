"""Row checks for loading tables under rules.

A rule is a named boolean column. As with a database ``CHECK`` constraint, a
row passes a rule when it is true or unknown (NULL) and fails only when it is
false. Failing rows are not dropped silently: they go to a quarantine table
together with the names of the rules they broke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_rules(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows passing every rule and rejected rows.

    The rejected frame has the input columns plus ``failed_rules``, an array
    of the names of the rules that evaluated to false. Both frames come from
    one projection of the input, so the rules are evaluated in a single pass.
    """
    failed = F.filter(
        F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    marked = df.withColumn("failed_rules", failed)
    passing = marked.filter(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = marked.filter(F.size("failed_rules") > 0)
    return passing, rejected


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false (NULL counts as passing)."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))
