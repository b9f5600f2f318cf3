"""Keeps an operator's own columns apart from those of the frame it works on."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators whose own columns begin with an underscore: the first argument's
    other columns that do so too have different names while the operator works."""

    @wraps(operator)
    def run(frame: DataFrame, *args, **kwargs) -> DataFrame:
        named = {a for arg in (*args, *kwargs.values()) for a in (arg if isinstance(arg, list) else [arg]) if isinstance(a, str)}
        taken = {c.lower() for c in frame.columns}
        apart: dict[str, str] = {}
        for column in frame.columns:
            if column.startswith("_") and column not in named:
                name = f"of{column}"
                while name.lower() in taken:
                    name = f"of_{name}"
                taken.add(name.lower())
                apart[column] = name
        result = operator(frame.withColumnsRenamed(apart), *args, **kwargs)
        return result.withColumnsRenamed({name: column for column, name in apart.items()})

    return run


__all__ = ["keeps_columns"]
