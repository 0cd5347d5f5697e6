"""Column reshaping: snake_case renames with collision handling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.functions.text import camel_to_snake


class ColumnCollision(ValueError):
    """Several source columns map to the same snake_case name."""


def snake_case_plan(columns: list[str], keep: str = "error") -> list[tuple[str, str, bool]]:
    """(source, target, kept) per column in table order.

    With keep='error' a collision raises; with keep='last' only the last
    column in table order that maps to a name is kept.
    """
    targets = [camel_to_snake(c) for c in columns]
    last = {t: i for i, t in enumerate(targets)}
    if keep == "error":
        dup = sorted({t for t in targets if targets.count(t) > 1})
        if dup:
            raise ColumnCollision(f"columns collide after renaming: {', '.join(dup)}")
    elif keep != "last":
        raise ValueError("keep must be 'error' or 'last'")
    return [(c, t, last[t] == i) for i, (c, t) in enumerate(zip(columns, targets))]


def snake_case_columns(df: DataFrame, keep: str = "error") -> DataFrame:
    """Rename every column to snake_case (a projection; no data moves)."""
    plan = snake_case_plan(df.columns, keep)
    return df.select(*[df[s].alias(t) for s, t, k in plan if k])
