"""Repeated passages removed through suffix arrays over aligned segments.

A passage counts as repeated if a string of `repeat` bytes in it also starts earlier in
the collection. Every string of that length (a window) has an anchor, its 16 bytes with the
smallest hash, and equal windows have equal anchors. Runs of windows with one anchor form a
segment, so all occurrences of a window meet where the segments of its anchor meet:

1. Segments travel as digests. Copies of an earlier segment are repeats as a whole. Only
   where different segments share an anchor are their bytes needed.
2. For these an enhanced suffix array is built per anchor. A stack scan over its common
   prefixes yields the interval tree; intervals whose occurrences differ in the byte before
   them are the maximal repeats, each with all its occurrences. All but the earliest go.
3. An anchor of more than `CROWD` different segments, as in a passage that very many texts
   share, gets no suffix array. Its windows are dealt by their own digests instead, and all
   but the earliest of each go. Of equal windows read together only the earliest is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import bounded_batches, stored, whole_text

REPEAT = 100  # bytes
GRAM = 16  # bytes of an anchor
BLOCK = 1 << 19  # bytes that are hashed at a time; working memory is some 80 times as much
CROWD = 1_000  # segments that are compared in one suffix array at most
LAST = (1 << 63) - 1  # stands for a missing id, which sorts last
SEGMENT = "doc long, start long, windows int, anchor long, whole long, tied boolean, copied boolean"
MARK = "doc long, start long, end long, anchor long"
PART = "anchor long, window long, doc long, start long, end long, data binary, copied boolean"


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each `span` neighbouring values."""
    width = 1
    while width * 2 <= span:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:len(values) - (span - width)], values[span - width:]) if span > width else values


def segments(texts: list[bytes], repeat: int = REPEAT) -> pd.DataFrame:
    """The segments of some texts: text number, start, number of windows, anchor and digest.

    `tied` says that an anchor stands twice in a window, so that a segment may repeat itself.
    """
    docs = np.array([i for i, text in enumerate(texts) if len(text) >= repeat], np.int64)
    if not len(docs):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("doc", "start", "windows", "anchor", "whole", "tied")})
    data = b"".join(texts[i] for i in docs) + bytes(8)
    sizes = np.array([len(texts[i]) for i in docs])
    begins = np.cumsum(sizes) - sizes
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))  # the 8 bytes from each place on
    n = len(data) - 8 - GRAM + 1
    hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += words[8:8 + n]
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # The low 7 bits hold the place, counted up for one minimum and down for the other.
    low = np.uint64(127)
    hashes &= ~low
    place = np.arange(n, dtype=np.uint64) & low
    first = _sliding_min(hashes | place, repeat - GRAM + 1)
    tied = (first ^ _sliding_min(hashes | (low - place), repeat - GRAM + 1)) & low != low
    inside = np.arange(len(first)) + repeat <= np.repeat(begins + sizes, sizes)[:len(first)]
    cuts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (inside[1:] != inside[:-1])]))
    ends = np.append(cuts[1:], len(first))[inside[cuts]]
    cuts = cuts[inside[cuts]]
    owner = np.searchsorted(begins, cuts, "right") - 1
    ties, view = np.concatenate([[0], np.cumsum(tied)]), memoryview(data)
    whole = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                         zip(cuts.tolist(), (ends + repeat - 1).tolist(), strict=True)), np.uint64, len(cuts))
    return pd.DataFrame({"doc": docs[owner], "start": cuts - begins[owner], "windows": ends - cuts,
                         "anchor": (first[cuts] >> np.uint64(7)).astype(np.int64), "whole": whole.view(np.int64),
                         "tied": ties[ends] > ties[cuts]})


def _repeat_starts(strings: list[bytes], repeat: int) -> set[bytes]:
    """The windows that stand after different bytes, or at the start of one string and elsewhere too.

    Maximal repeats start with these. A window that stands once, or always after the same byte, starts none.
    """
    before: dict[bytes, int] = {}
    starts: set[bytes] = set()
    for k, s in enumerate(strings):
        last = ~k  # unlike any byte and any other string's start
        for i in range(len(s) - repeat + 1):
            window = s[i:i + repeat]
            if before.setdefault(window, last) != last:
                starts.add(window)
            last = s[i]
    return starts


def maximal_repeats(strings: list[bytes], repeat: int = REPEAT) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, occurrences) of each maximal repeat of at least `repeat` bytes.

    Occurrences are pairs of string number and offset, all of them, in no order. The suffix
    array holds only suffixes with which a maximal repeat can start.
    """
    starts = _repeat_starts(strings, repeat)
    suffixes = sorted((s[i:], k, i) for k, s in enumerate(strings) for i in range(len(s) - repeat + 1)
                      if s[i:i + repeat] in starts) if starts else []

    def common(a: bytes, b: bytes) -> int:
        if a[:repeat] != b[:repeat]:
            return 0
        most = min(len(a), len(b))
        return next((i for i in range(repeat, most) if a[i] != b[i]), most)

    open_intervals: list[tuple[int, int]] = []  # common prefix and first rank
    for rank, prefix in enumerate([*(common(a[0], b[0]) for a, b in pairwise(suffixes)), 0], 1):
        left = rank - 1
        while open_intervals and open_intervals[-1][0] > prefix:
            length, left = open_intervals.pop()
            found = [(k, i) for _, k, i in suffixes[left:rank]]
            before = {strings[k][i - 1] if i else (k,) for k, i in found}
            if len(before) > 1:
                yield length, found
        if prefix and (not open_intervals or open_intervals[-1][0] < prefix):
            open_intervals.append((prefix, left))


def _mark_copies(batches: Iterator[pd.DataFrame], repeat: int) -> Iterator[pd.DataFrame]:
    """Read segments in order of anchor, digest and place; mark copies, and segments to compare.

    A mark without an anchor is a repeat; one with an anchor shares it with another segment.
    """
    held = None  # the last first occurrence, whose anchor may go on in the next batch
    last = None
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        before = rows.shift(1)
        same = (rows["anchor"] == before["anchor"]) & (rows["whole"] == before["whole"])
        again = same & (rows["doc"] == before["doc"]) & (rows["start"] == before["start"])
        fresh = np.arange(len(rows)) >= (0 if last is None else 1)
        copies = rows[(same & ~again | rows["copied"]) & fresh]
        firsts = rows[~same & ~rows["copied"] & fresh].assign(shared=False)
        if held is not None:
            firsts = pd.concat([held, firsts], ignore_index=True)
        anchors = firsts["anchor"].to_numpy()
        equal = anchors[1:] == anchors[:-1]
        firsts["shared"] |= np.append(equal, False) | np.append(False, equal)[:len(firsts)] | firsts["tied"]
        held, firsts, last = firsts.iloc[-1:], firsts.iloc[:-1], rows.iloc[-1:]
        found = pd.concat([copies.assign(anchor=None), firsts[firsts["shared"]]])
        yield _marks(found, repeat)
    if held is not None:
        yield _marks(held[held["shared"]], repeat)


def _marks(rows: pd.DataFrame, repeat: int) -> pd.DataFrame:
    return pd.DataFrame({"doc": rows["doc"], "start": rows["start"], "end": rows["start"] + rows["windows"] + repeat - 1,
                         "anchor": rows["anchor"].astype("Int64")})


def _deal(batches: Iterator[pd.DataFrame], repeat: int) -> Iterator[pd.DataFrame]:
    """Segments with their bytes; those of crowded anchors as single windows and runs of copies."""
    columns = [c.split()[0] for c in PART.split(", ")]
    for batch in batches:
        crowded = batch["crowded"].to_numpy(bool)
        yield batch[~crowded].assign(window=0, copied=False)[columns]
        rest = batch[crowded].sort_values(["doc", "start"])
        for at in range(0, len(rest), CROWD):
            seen: dict[tuple[int, int], tuple[int, int]] = {}
            found: list[tuple] = []
            for row in rest.iloc[at:at + CROWD].itertuples(index=False):
                run = None  # where a run of copies began
                for i in range(len(row.data) - repeat + 1):
                    window, start = xxhash.xxh3_64_intdigest(row.data[i:i + repeat]) - (1 << 63), row.start + i
                    if seen.setdefault((row.anchor, window), (row.doc, start)) != (row.doc, start):
                        run = start if run is None else run
                        continue
                    if run is not None:
                        found.append((row.anchor, 0, row.doc, run, start - 1 + repeat, None, True))
                        run = None
                    found.append((row.anchor, window, row.doc, start, start + repeat, None, False))
                if run is not None:
                    found.append((row.anchor, 0, row.doc, run, row.end, None, True))
            yield pd.DataFrame(found, columns=columns)


def _compare(batches: Iterator[pd.DataFrame], repeat: int) -> Iterator[pd.DataFrame]:
    """Read segments and windows in order of anchor, window and place and yield the repeated spans."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    found: list[tuple[int, int, int]] = []
    for _, group in groupby(rows, key=lambda row: (row.anchor, row.window, row.copied)):
        head = next(group)
        if head.data is None:
            found += [(row.doc, row.start, row.end) for row in chain([head], group)
                      if row.copied or (row.doc, row.start) != (head.doc, head.start)]
        else:
            parts = [head, *group]
            for length, places in maximal_repeats([p.data for p in parts], repeat):
                spots = {(parts[k].doc, parts[k].start + i) for k, i in places}
                first = min(spots)
                found += [(doc, start, start + length) for doc, start in spots if (doc, start) != first]
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["doc", "start", "end"])
            found = []
    yield pd.DataFrame(found, columns=["doc", "start", "end"])


def repeated_spans(texts: DataFrame, repeat: int = REPEAT, crowd: int = CROWD) -> DataFrame:
    """`doc` and its repeated `spans` (start, end in bytes; they may overlap), for texts with repeats.

    `texts` has the columns `doc` (long) and `data` (binary).
    """
    bounded_batches(texts.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc", kind="stable")
            docs, texts = batch["doc"].to_numpy(), batch["data"].tolist()
            blocks = np.cumsum([len(t) for t in texts]) // BLOCK
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            parts = [segments(texts[a:b], repeat).assign(first=a)
                     for a, b in zip(starts, [*starts[1:], len(texts)], strict=True)]
            if parts:
                found = pd.concat(parts, ignore_index=True)
                found["doc"] = docs[(found["doc"] + found.pop("first")).to_numpy(np.int64)]
                # Copies within these texts need no comparison elsewhere, so a passage that
                # very many texts share sends one row from here.
                place = found.groupby(["anchor", "whole"])[["doc", "start"]].transform("first")
                found["copied"] = (found["doc"] != place["doc"]) | (found["start"] != place["start"])
                yield found.astype({"tied": bool, "copied": bool})

    found = texts.mapInPandas(cut, SEGMENT)
    meeting = F.when(F.col("copied"), F.xxhash64("doc", "start")).otherwise(F.col("anchor"))
    marks = stored(found.withColumn("anchor", meeting).repartition("anchor")
                   .sortWithinPartitions("anchor", "whole", "doc", "start")
                   .mapInPandas(lambda batches: _mark_copies(batches, repeat), MARK), "repeat-marks")

    shared = marks.where("anchor is not null")
    crowded = shared.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    shared = shared.join(crowded, "anchor", "left").groupBy("doc") \
        .agg(F.collect_list(F.struct("anchor", "start", "end", F.col("n").isNotNull().alias("crowded"))).alias("parts"))
    compared = texts.join(shared, "doc").select("doc", F.explode(F.transform("parts", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["start"].alias("start"), p["end"].alias("end"), p["crowded"].alias("crowded"),
        F.substring("data", (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")).alias("data")))).alias("p")) \
        .select("doc", "p.*").mapInPandas(lambda batches: _deal(batches, repeat), PART) \
        .withColumn("window", F.when(F.col("copied"), F.xxhash64("doc", "start")).otherwise(F.col("window"))) \
        .repartition("anchor", "window").sortWithinPartitions("anchor", "window", "copied", "doc", "start") \
        .mapInPandas(lambda batches: _compare(batches, repeat), "doc long, start long, end long")
    return marks.where("anchor is null").select("doc", "start", "end").union(compared) \
        .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _inside_character(data: bytes, at: int) -> bool:
    return at < len(data) and data[at] & 0xC0 == 0x80


def _without(data: bytes, spans: list | None, whole_characters: bool = False) -> tuple[bytes, list[dict]]:
    """The bytes outside the spans, and the spans merged where they overlap or touch."""
    merged: list[dict] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        while whole_characters and start and _inside_character(data, start):
            start -= 1
        while whole_characters and _inside_character(data, end):
            end += 1
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], min(end, len(data)))
        elif start < len(data):
            merged.append({"start": start, "end": min(end, len(data))})
    cuts = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)), merged


def remove_repeats(docs: DataFrame, repeat: int = REPEAT, id_col: str = "doc_id", text_col: str = "text",
                   other_columns: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """One row per input row: id, `n_bytes`, the `removed` spans in bytes, and the bytes `kept`.

    A byte goes if a string of `repeat` bytes that covers it also starts earlier: in a text
    with a smaller id, or before in the same text. Ids are integers; rows without one come
    last and count as one text. Rows repeated under one id are the same place, so they do not
    remove each other. Null texts are empty. With `whole_characters` a character cut in half by a
    span goes as a whole, so what is kept is valid text. Columns named in `other_columns` are handed on in
    a struct `others`; no other column is read.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("doc")
    data = F.encode(whole_text(text_col), "UTF-8").alias("data")

    @F.pandas_udf("removed array<struct<start:long,end:long>>, kept binary")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            found = [_without(text, s, whole_characters) for text, s in zip(texts, spans, strict=True)]
            yield pd.DataFrame({"removed": [s for _, s in found], "kept": [k for k, _ in found]})

    others = [F.struct(*[F.col(c) for c in other_columns]).alias("others")] if other_columns else []
    return docs.select(place, data, F.col(id_col).alias("id"), *others) \
        .join(repeated_spans(docs.select(place, data), repeat), "doc", "left") \
        .select("id", F.octet_length("data").cast("long").alias("n_bytes"), remove("data", "spans").alias("left"),
                *(["others"] if other_columns else [])) \
        .select(F.col("id").alias(id_col), "n_bytes", "left.removed", "left.kept",
                *(["others"] if other_columns else []))
