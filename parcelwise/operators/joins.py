"""Joins: label lookups, pre-aggregated detail joins, key probes and write-backs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame | None, fact_key: str, columns: Mapping[str, str],
                dim_key: str = "id", types: Mapping[str, str] | None = None,
                small: bool = False) -> DataFrame:
    """Left-join labels from a code table whose ``dim_key`` is unique; a miss gives NULL.

    ``columns`` maps dimension columns to output names. When the code table is not
    available (``dim`` is None) the outputs are typed NULLs, so the result's schema
    does not depend on which lookups a deployment has. ``small`` marks a table of
    fixed, known size that may be broadcast; otherwise adaptive execution decides
    from the measured size.
    """
    types = dict(types or {})
    if dim is None:
        return fact.select("*", *[F.lit(None).cast(types.get(src, "string")).alias(out)
                                  for src, out in columns.items()])
    key_alias = f"__lookup_{fact_key}"
    right = dim.select(F.col(dim_key).alias(key_alias),
                       *[F.col(src).alias(out) for src, out in columns.items()])
    if small:
        right = F.broadcast(right)
    joined = fact.join(right, fact[fact_key] == right[key_alias], "left")
    return joined.drop(key_alias)


def code_names(labels: DataFrame | None, codes: Mapping[str, str]) -> dict[str, Column]:
    """Names of codes out of small code tables that are landed as one table (``code_table, id, name``).

    ``codes`` maps a code table to the column that holds its codes. All tables asked for are read
    in one pass, into a single row of maps from id to name, so a lookup costs neither a
    join nor a scan of its own. An unknown code has no name, and without ``labels`` no code has one.
    """
    if labels is None:
        return {table: F.lit(None).cast("string") for table in codes}
    entry = F.struct("id", "name")
    maps = labels.where(F.col("code_table").isin(list(codes)) & F.col("id").isNotNull()).agg(F.struct(*[
        F.map_from_entries(F.collect_set(F.when(F.col("code_table") == table, entry))).alias(table)
        for table in codes]).alias("maps")).scalar()
    return {table: F.try_element_at(maps[table], F.col(code).cast("bigint")) for table, code in codes.items()}


def join_aggregate(df: DataFrame, detail: DataFrame, keys: list[tuple[str, str]],
                   aggs: list[Column], needed: DataFrame | None = None) -> DataFrame:
    """Aggregate detail rows per key first, then left-join, so no row of ``df`` fans out.

    ``keys`` pairs a column of ``df`` with the matching detail column; detail rows
    with a NULL key never match. ``needed`` lists values of one or more detail columns that ``df``
    can ask for; other detail rows are dropped before they are aggregated.
    """
    if needed is not None:
        detail = detail.join(needed, needed.columns, "left_semi")
    detail_cols = [d for _, d in keys]
    agg = detail.groupBy(*detail_cols).agg(*aggs)
    renamed = agg.select(*[F.col(d).alias(f"__k{i}") for i, d in enumerate(detail_cols)],
                         *[c for c in agg.columns if c not in detail_cols])
    cond = None
    for i, (left, _) in enumerate(keys):
        term = df[left] == renamed[f"__k{i}"]
        cond = term if cond is None else cond & term
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"__k{i}" for i in range(len(keys))])


def existing_keys(target: DataFrame, batch: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Distinct non-NULL keys of ``batch`` that the target already holds.

    The target side is scanned once and semi-joined against the batch's distinct
    keys; for the usual small batch against a large target that side is small enough
    for adaptive execution to broadcast it.
    """
    def keycol(df):
        c = F.col(key)
        return (c.cast("string") if as_text else c).alias(key)

    batch_keys = batch.select(keycol(batch)).where(F.col(key).isNotNull()).distinct()
    target_keys = target.select(keycol(target)).where(F.col(key).isNotNull())
    return target_keys.join(batch_keys, key, "left_semi").distinct()


def new_rows(batch: DataFrame, target: DataFrame, key: str | None, as_text: bool = False) -> DataFrame:
    """Batch rows whose key the target does not hold; repeats inside the batch all survive.

    A NULL key is never known, and ``key=None`` keeps every row.
    """
    if key is None:
        return batch
    known = existing_keys(target, batch, key, as_text).withColumnRenamed(key, "__known")
    probe = F.col(key).cast("string") if as_text else F.col(key)
    return batch.join(known, probe == F.col("__known"), "left_anti")


def update_from(target: DataFrame, source: DataFrame, on: list[tuple[str, str]],
                assignments: Mapping[str, str], where: Column | None = None,
                flag: str | None = None) -> DataFrame:
    """``UPDATE target SET col = source.value FROM source WHERE keys match [AND where]``.

    ``source`` must be unique on its key columns. Matched rows take the source
    value even when it is NULL; all other rows keep theirs. Column order of the
    target is kept. ``flag`` names an optional boolean output telling updated rows.
    """
    src_keys = [s for _, s in on]
    right = source.select(*[F.col(s).alias(f"__u{i}") for i, s in enumerate(src_keys)],
                          *[F.col(v).alias(f"__v_{c}") for c, v in assignments.items()],
                          F.lit(True).alias("__matched"))
    cond = None
    for i, (t, _) in enumerate(on):
        term = target[t] == right[f"__u{i}"]
        cond = term if cond is None else cond & term
    joined = target.join(right, cond, "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    cols = []
    for name in target.columns:
        if name in assignments:
            cols.append(F.when(hit, F.col(f"__v_{name}")).otherwise(F.col(name))
                        .cast(target.schema[name].dataType).alias(name))
        else:
            cols.append(F.col(name))
    if flag:
        cols.append(hit.alias(flag))
    return joined.select(cols)


def latest_version(df: DataFrame, key: Iterable[str] | str, order: Iterable[str] | str,
                   count_as: str | None = None, distinct_by: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (compared left to right).

    Built as an aggregate with ``max_by`` so it combines map-side: a key with very
    many versions never has to sit in one task. ``count_as`` adds the number of rows
    (or of distinct ``distinct_by`` values) per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(row, rank).alias("__row")]
    if count_as:
        aggs.append((F.count_distinct(F.col(distinct_by)) if distinct_by else F.count(F.lit(1))).alias(count_as))
    out = df.groupBy(*[F.col(k).alias(f"__g_{k}") for k in keys]).agg(*aggs)
    select = [F.col(f"__row.{c}").alias(c) for c in cols]
    if count_as:
        select.append(F.col(count_as))
    return out.select(select)
