"""Ordered per-key computations that stay parallel when one key is huge.

A window partitioned by rider alone sends every row of a rider to one task, and
one rider may hold a large share of all rows. These operators split each key's
ordered rows into nested chunks (for example day, then a block within the
day), work inside the finest chunks in parallel, and stitch chunks together
level by level through per-chunk summaries. Every window then holds either the
rows of one finest chunk, or the chunks of one parent chunk (such as the
blocks of one day, or the days of one key), never all rows of a key.

The chunk columns must follow the order: sorting by the chunk columns and
then by the order columns must give the key's full order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(chunks: str | Sequence[str]) -> list[str]:
    return [chunks] if isinstance(chunks, str) else list(chunks)


def chunked_running_total(
    df: DataFrame,
    key: str,
    chunk: str | Sequence[str],
    order: Sequence[str],
    value: str,
    total_name: str = "running_total",
    position_name: str = "position",
) -> DataFrame:
    """Running sum of `value` and 1-based position per `key`, ordered by (*chunk, *order).

    NULL values add nothing; the total is NULL only while every value so far
    is NULL. Rows with a NULL chunk column are not ordered and are left out.
    """
    levels = _as_list(chunk)
    rows = df
    for c in levels:
        rows = rows.filter(F.col(c).isNotNull())
    finest = [key, *levels]
    per_chunk = rows.groupBy(*finest).agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    # For each level, what all earlier sibling chunks hold; summed over levels
    # this is everything before the finest chunk in the key's order.
    offsets = None
    for i, level in enumerate(levels):
        group = [key, *levels[: i + 1]]
        parent = [key, *levels[:i]]
        sums = per_chunk.groupBy(*group).agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
        earlier = Window.partitionBy(*parent).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        level_off = sums.select(
            *group,
            F.sum("_s").over(earlier).alias(f"_bs{i}"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(f"_bn{i}"),
        )
        offsets = level_off if offsets is None else offsets.join(level_off, parent)
    before_sum = [F.col(f"_bs{i}") for i in range(len(levels))]
    before_rows = sum((F.col(f"_bn{i}") for i in range(len(levels))), F.lit(0))
    offsets = offsets.select(
        *finest,
        F.when(
            F.greatest(*[c.isNotNull() for c in before_sum]) if len(before_sum) > 1 else before_sum[0].isNotNull(),
            sum((F.coalesce(c, F.lit(0)) for c in before_sum), F.lit(0)),
        ).alias("_before_sum"),
        before_rows.alias("_before_rows"),
    )
    # The join output is hash-partitioned on the finest chunk, which the
    # window below reuses, so the rows are shuffled once.
    joined = rows.join(offsets, finest, "inner")
    inside = Window.partitionBy(*finest).orderBy(*order)
    run = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    total = F.when(F.col("_before_sum").isNull() & run.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_before_sum"), F.lit(0)) + F.coalesce(run, F.lit(0))
    )
    position = F.col("_before_rows") + F.row_number().over(inside)
    return (
        joined.withColumn(total_name, total)
        .withColumn(position_name, position.cast("bigint"))
        .drop("_before_sum", "_before_rows")
    )


def chunked_consecutive_pairs(
    df: DataFrame,
    key: str,
    chunk: str | Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
    is_link: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
    of_previous: Sequence[str] | None = None,
    of_next: Sequence[str] | None = None,
) -> DataFrame:
    """Per `key`, count consecutive row pairs (previous, next) that satisfy `is_link`.

    Rows are ordered by the chunk columns then `order`. `carry` names the
    columns the link test reads; `is_link(prev, cur)` receives accessors
    returning a column of the previous and of the current row. Pairs inside a
    finest chunk use a window over that chunk; pairs across a border pair the
    last row of one chunk with the first row of the next, level by level from
    the finest chunks up. Returns (key, rows, links) for every key. Where chunks
    hold few rows, most of what is shuffled are their first and last rows:
    `of_previous` and `of_next` name the columns of `carry` that the test reads of
    either row, by default all.
    """
    levels = _as_list(chunk)
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    rows = df.select(key, *levels, order_struct.alias("_ord"), *carry)
    finest = [key, *levels]

    inside = Window.partitionBy(*finest).orderBy("_ord")
    prev_inside = {c: F.lag(c).over(inside) for c in carry}
    has_prev = F.row_number().over(inside) > 1
    link_inside = has_prev & F.coalesce(is_link(lambda c: prev_inside[c], F.col), F.lit(False))
    within = rows.withColumn("_link", link_inside.cast("int"))
    summary = within.groupBy(*finest).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_link").cast("long").alias("_links"),
        F.min_by(F.struct(*(of_next or carry)), F.struct("_ord", *carry)).alias("_first"),
        F.max_by(F.struct(*(of_previous or carry)), F.struct("_ord", *carry)).alias("_last"),
    )
    # Stitch the finest level into its parent, then that into its parent...
    for i in range(len(levels) - 1, -1, -1):
        parent = [key, *levels[:i]]
        across = Window.partitionBy(*parent).orderBy(levels[i])
        prev_last = F.lag("_last").over(across)
        border = prev_last.isNotNull() & F.coalesce(
            is_link(lambda c: prev_last[c], lambda c: F.col("_first")[c]), F.lit(False)
        )
        stitched = summary.withColumn("_border", border.cast("long"))
        summary = stitched.groupBy(*parent).agg(
            F.sum("_rows").alias("_rows"),
            (F.sum("_links") + F.sum("_border")).alias("_links"),
            F.min_by("_first", levels[i]).alias("_first"),
            F.max_by("_last", levels[i]).alias("_last"),
        )
    return summary.select(key, F.col("_rows").alias("rows"), F.col("_links").cast("bigint").alias("links"))
