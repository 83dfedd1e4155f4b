"""Generic cores the domain operators are thin over.

* ``first_per_key``: top-1 row per key. ``row_number`` plus a filter lets
  Catalyst insert a ``WindowGroupLimit`` on both sides of the shuffle, so each
  map task already drops rows that cannot win.
* ``changed_from_previous``: keep rows whose value differs NULL-safely from the
  row before them within a key.
* ``neighbour_value``, ``number_in_order`` and ``last_before``: window functions
  over a key of any size, split into time slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType
from pyspark.sql.window import WindowSpec

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def changed_from_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                          previous_alias: str) -> DataFrame:
    """Rows whose ``value`` is distinct (NULL-safe) from the previous row's, with that previous value.

    The first row of a key compares with NULL, so it is kept unless its own value is NULL.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(F.col(value)).over(w)
    return df.withColumn(previous_alias, prev).where(~F.col(value).eqNullSafe(F.col(previous_alias)))


def rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL side or a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# Rows of a key are worked on in slices of this length: a day, in microseconds.
SLICE_WIDTH = 86_400_000_000
_SLICE, _EDGE, _BEFORE = "__slice", "__edge", "__before"


def _sliced(df: DataFrame, order: Sequence[str], width: int) -> DataFrame:
    """Number the slice of each row from the first column of ``order``, a timestamp or a whole number."""
    first = F.col(order[0])
    number = F.unix_micros(first) if isinstance(df.schema[order[0]].dataType, TimestampType) else first.cast("long")
    # NULLs sort first, so their slice comes before all others.
    return df.withColumn(_SLICE, F.coalesce(F.floor(number / width), F.lit(-(1 << 62))))


def _with_edges(sliced: DataFrame, keys: Sequence[str], end: Column, carried: Column, column: str,
                edge: int) -> DataFrame:
    """Add to every slice of a key one row that holds, in ``column``, what the other slices hand over to it.

    ``end`` sums up a slice, and ``carried`` is taken over a key's slices in
    order. The added row has ``edge`` in the column ``__edge``, all others 1.
    """
    ends = sliced.groupBy(*keys, _SLICE).agg(end.alias("__end"))
    ends = ends.select(*keys, _SLICE, carried.alias(column), F.lit(edge).alias(_EDGE))
    return sliced.withColumn(_EDGE, F.lit(1)).unionByName(ends, allowMissingColumns=True)


def _order(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(_EDGE, *[F.col(c).asc_nulls_first() for c in order])


def neighbour_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                    direction: str = "previous", slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key in ``order``.

    Equal to ``lag``/``lead`` over ``Window.partitionBy(keys).orderBy(order)``
    with ``order`` ascending and NULLs first, which must be a total order within
    a key. Each key is split into time slices, so that one with very many rows is
    spread over many tasks; a slice gets the value next to it from a table of one
    row for each key and slice.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    previous = direction == "previous"
    shift, pick = (F.lag, F.max_by) if previous else (F.lead, F.min_by)
    carried = shift("__end").over(Window.partitionBy(*keys).orderBy(_SLICE))
    rows = _with_edges(_sliced(df, order, slice_width).withColumn(_BEFORE, F.col(value)), keys,
                       pick(value, F.struct(*order)), carried, _BEFORE, 0 if previous else 2)
    return (rows.withColumn(out, shift(_BEFORE).over(_order(keys, order))).where(F.col(_EDGE) == 1)
            .select(*[c for c in df.columns if c != out], out))


def number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
                    slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key in ``order`` (ascending, NULLs first).

    Equal to ``row_number()`` over ``Window.partitionBy(keys).orderBy(order)``
    when ``order`` is total within a key. Rows are numbered within time slices,
    which then add the number of rows in the slices before them.
    """
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("__end").over(earlier), F.lit(0))
    rows = _with_edges(_sliced(df, order, slice_width).withColumn(_BEFORE, F.lit(1).cast("long")), keys,
                       F.count(F.lit(1)), carried, _BEFORE, 0)
    so_far = _order(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn(out, F.sum(_BEFORE).over(so_far).cast("int")).where(F.col(_EDGE) == 1)
            .select(*[c for c in df.columns if c != out], out))


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                slice_width: int = SLICE_WIDTH) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among earlier rows of the same key in ``order``.

    Keys are split into time slices; a slice starts from the last value of the
    slices before it.
    """
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    rows = _with_edges(_sliced(df, order, slice_width).withColumn(_BEFORE, F.col(value)), keys, last,
                       F.last("__end", ignorenulls=True).over(earlier), _BEFORE, 0)
    so_far = _order(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(out, F.last(_BEFORE, ignorenulls=True).over(so_far)).where(F.col(_EDGE) == 1)
            .select(*[c for c in df.columns if c != out], out))
