"""Row-wise reductions across the columns of one wide row.

A wide row is packed once into an array in header order (one projection), and every statistic is
an array or higher-order function over it. This keeps the plan flat for thousands of columns
(a chain of ``+`` over 1,000 columns overflows the analyser's stack), stays inside whole-stage
code generation, and never shuffles: each function here is a pure projection.

Column-valued features (which column holds the max, where a change starts) are reported as the
column's code from :func:`tessera.operators.encoders.column_codes`; the code of ``'NaN'`` means
"no column".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.scalars import quoted, safe_ratio


def pack(columns: Sequence[str], dtype: str = "double") -> Column:
    """The row's cells in header order as one array (NULL cells kept in place).

    Written as SQL text: with hundreds of columns, making each of them in Python takes seconds.
    """
    return F.expr(f"array({', '.join(f'CAST({quoted(c)} AS {dtype})' for c in columns)})")


def code_array(codes: Sequence[int]) -> Column:
    """A literal array of column codes, aligned with :func:`pack` order."""
    return F.expr(f"array({', '.join(str(int(c)) for c in codes)})")


def present(v: Column) -> Column:
    """The non-NULL cells of a packed row, in header order."""
    return F.array_compact(v)


def array_sum(p: Column) -> Column:
    """Sum of a NULL-free array; NULL when it is empty."""
    return F.when(F.size(p) > 0, F.aggregate(p, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def first_code_of(v: Column, target: Column, codes: Column, nan_code: int) -> Column:
    """Code of the first column (header order) whose cell equals ``target``; ``nan_code`` if none."""
    pos = F.array_position(v, target)
    return F.when(target.isNull() | (pos == 0), F.lit(nan_code)).otherwise(F.element_at(codes, pos.cast("int")))


def summary(v: Column, p: Column, codes: Column, nan_code: int, names: dict[str, str]) -> list[Column]:
    """Sum, mean, max, min, min/max ratio, missing and present counts and extreme-holding columns.

    ``v`` is the packed row and ``p`` its present cells (both already projected as columns, so each
    is computed once per row). ``names`` maps the statistic keys ``sum mean max min ratio diff
    nan reg idxmax idxmin`` to output names; absent keys are not produced.
    """
    s = array_sum(p)
    mx, mn = F.array_max(p), F.array_min(p)
    exprs = {
        "sum": s,
        "mean": s / F.size(p),
        "max": mx,
        "min": mn,
        "diff": mx - mn,
        "ratio": safe_ratio(mn, mx),
        "nan": (F.size(v) - F.size(p)).cast("int"),
        "reg": F.size(p).cast("int"),
        "idxmax": first_code_of(v, mx, codes, nan_code).cast("int"),
        "idxmin": first_code_of(v, mn, codes, nan_code).cast("int"),
    }
    return [exprs[k].alias(out) for k, out in names.items()]


def changed_cells(v: Column, start: Column) -> Column:
    """Present cells that differ from ``start`` (all present cells when it is NULL), as
    ``struct(x, i)`` with the 1-based header position ``i``. Equality is exact.

    Project this once into its own column; :func:`time_change` then reads it without
    re-evaluating the filter per output.
    """
    tagged = F.transform(v, lambda x, i: F.struct(x.alias("x"), (i + 1).alias("i")))
    return F.filter(tagged, lambda e: e["x"].isNotNull() & (start.isNull() | (e["x"] != start)))


def time_change(changed: Column, start: Column, codes: Column, nan_code: int) -> list[Column]:
    """First and last changed cells (see :func:`changed_cells`), their codes, gap and ratio."""
    first = F.get(changed, F.lit(0))
    last = F.get(changed, F.size(changed) - 1)

    def code(e: Column) -> Column:
        return F.when(e.isNull(), F.lit(nan_code)).otherwise(F.element_at(codes, e["i"])).cast("int")

    f, l = first["x"], last["x"]
    return [
        code(first).alias("time_diff_start_col"),
        code(last).alias("time_diff_end_col"),
        (l - f).alias("time_diff_value"),
        safe_ratio(l, f).alias("time_ratio_value"),
        f.alias("first_time_value"),
        l.alias("last_time_value"),
        start.alias("first_date_value"),
    ]


def relative(columns: Sequence[str], anchor: Column) -> list[Column]:
    """Each column minus the row's anchor value (NULL wherever either is NULL)."""
    return [(F.col(c) - anchor).alias(c) for c in columns]


def step_values(v: Column, k: int) -> Column:
    """The k smallest distinct present non-zero values of a row, ascending (project it once)."""
    return F.slice(F.array_sort(F.array_distinct(F.filter(v, lambda x: x.isNotNull() & (x != 0)))), 1, k)


def time_steps(v: Column, steps: Column, codes: Column, nan_code: int, k: int) -> list[Column]:
    """For each of the k step values (see :func:`step_values`): ``time_diff_step_i`` (the value),
    ``column_counts_step_i`` (cells holding it), ``time_cost_step_i`` (value / count) and
    ``first_column_step_i`` (code of its first cell).

    Unused steps are (NULL, 0, 0, no column). Equality is exact; negative values count.
    """
    out = []
    for i in range(k):
        s = F.get(steps, F.lit(i))
        n = F.size(F.filter(v, lambda x: x == s))
        out += [
            s.alias(f"time_diff_step_{i}"),
            F.when(s.isNull(), F.lit(0)).otherwise(n).cast("int").alias(f"column_counts_step_{i}"),
            F.when(s.isNull(), F.lit(0.0)).otherwise(s / n).alias(f"time_cost_step_{i}"),
            first_code_of(v, s, codes, nan_code).cast("int").alias(f"first_column_step_{i}"),
        ]
    return out


def level_positions(v: Column, levels: Sequence[str], codes: Column, nan_code: int) -> list[Column]:
    """Per level: codes of the first and last column holding it and the number of such columns.

    A level absent from the row gives (no column, no column, 0). ``v`` is the row's text cells.
    """
    rev = F.reverse(v)
    width = F.size(v)
    out = []
    for lv in levels:
        x = F.lit(lv)
        first = F.array_position(v, x)
        last_from_end = F.array_position(rev, x)
        found = first > 0
        out += [
            F.when(found, F.element_at(codes, first.cast("int"))).otherwise(F.lit(nan_code)).cast("int")
            .alias(f"level_{lv}_start_column"),
            F.when(found, F.element_at(codes, (width - last_from_end + 1).cast("int"))).otherwise(F.lit(nan_code))
            .cast("int").alias(f"level_{lv}_end_column"),
            F.size(F.filter(v, lambda e: e == x)).cast("int").alias(f"level_{lv}_column_counts"),
        ]
    return out


def group_mean(v: Column) -> Column:
    """Mean of a group's present cells (NULL when none); project it before :func:`group_variance`."""
    p = F.array_compact(v)
    return array_sum(p) / F.size(p)


def group_variance(v: Column, mean: Column) -> Column:
    """Sample variance of a group's present cells around an already projected mean (NULL below 2)."""
    p = F.array_compact(v)
    n = F.size(p)
    sq = F.aggregate(p, F.lit(0.0).cast("double"), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, sq / (n - 1))


def station_groups(columns: Sequence[str]) -> dict[str, list[str]]:
    """Column groups by line (``L3``) and by station (``L3_S29``), from names ``L<l>_S<s>_<x>``.

    Groups keep header order; lines come before stations, each in first-appearance order.
    """
    lines: dict[str, list[str]] = {}
    stations: dict[str, list[str]] = {}
    for c in columns:
        parts = c.split("_")
        if len(parts) >= 3 and parts[0].startswith("L") and parts[1].startswith("S"):
            lines.setdefault(parts[0], []).append(c)
            stations.setdefault(f"{parts[0]}_{parts[1]}", []).append(c)
    return {**lines, **stations}
