"""SQL expressions for binning and one-hot encoding.

An encoder has hundreds of small expressions, and each ``Column`` operation makes several JVM calls.
To avoid that overhead, these functions take and return SQL strings, which the caller parses once
with ``expr``. The SQL is kept flat because the JVM won't JIT-compile methods over 8000 bytes.
"""

from bisect import bisect_right
from collections.abc import Sequence

# Matches any number but excludes null and NaN, which Spark orders above infinity.
_NOT_NAN_SQL = "{} <= double('inf')"


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def bin_lookup_sql(
    value: str,
    edges: Sequence[float],
    bin_values: Sequence[str | int],
    fill_value: float | None = None,
    recode: tuple[float, float] | None = None,
) -> str:
    """Build SQL for ``bin_values[i]``, where ``i`` counts the ``edges`` at or below ``value``.

    Null and NaN are imputed with ``fill_value``, or yield null if it is unset. After imputation,
    ``recode=(threshold, replacement)`` replaces any value above the threshold.
    """
    edges, is_number = sorted(edges), _NOT_NAN_SQL.format(value)
    cases = [
        (f"{value} < {float(edge)!r}D", result)
        for edge, result in zip(edges, bin_values)
    ]
    cases.append((is_number, bin_values[len(edges)]))
    if recode:
        threshold, replacement = recode
        recoded = bin_values[bisect_right(edges, replacement)]
        cases.insert(0, (f"{value} > {float(threshold)!r}D AND {is_number}", recoded))
        fill_value = (
            replacement
            if fill_value is not None and fill_value > threshold
            else fill_value
        )
    otherwise = (
        "NULL" if fill_value is None else bin_values[bisect_right(edges, fill_value)]
    )
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def category_index_sql(
    category: str, size: int, offset: int = 0, otherwise: str = "NULL"
) -> str:
    """Build SQL for ``category + offset``, or ``otherwise`` if it is not in ``range(size)``."""
    return f"if({category} >= 0 AND {category} < {size}, {category} + {offset}, {otherwise})"


def one_hot_sql(index: str | int, size: int) -> str:
    """Build SQL for a one-hot array of length ``size``; ``index == size`` yields all zeros."""
    padded = f"concat(array_repeat(0D, {size}), array(1D), array_repeat(0D, {size}))"
    return f"slice({padded}, {size + 1} - {index}, {size})"
