"""Scores of documents under an n-gram language model with deleted interpolation.

A word's probability mixes the relative frequencies of its n-grams of every order and a
uniform one. How they are mixed depends on how often the context was seen. The weights are
learned by expectation-maximisation on documents left out of the counts.

The counts grow with the collection and are never gathered. Each batch of texts sends its
distinct n-grams, as sorted 64-bit keys, to the tasks that count them, and gets back the
sums in the same order. Two different n-grams share a key with odds of about
one in 40 for a billion n-grams; their counts are then added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import arrow_schema, bounded_batches, stored, whole_text

# Text counted by one task at a time, in bytes.
ROUTE_BYTES = 16 << 20
# Megabytes of text whose n-grams are sent together.
BATCH_MEGABYTES = 6
# What a document is used for: counting, learning the weights, or neither.
COUNTED, DELETED, HELD_OUT = range(3)
EM_ROUNDS = 12
# Contexts are told apart by the length of their frequency in bits.
BITS = 64


@dataclass(frozen=True)
class Mixture:
    """Totals of the learning documents and the weights of each order per context frequency."""

    tokens: int
    words: int
    weights: np.ndarray  # [order of the longest known context * BITS + bits of its frequency, order]


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, byte by byte of each: the high bytes of sorted or small numbers are nearly all equal."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: list[bytes], sizes: list[int], dtype: type) -> np.ndarray:
    """The numbers of several packs, one pack after the other; `sizes` tells how many are in each."""
    width, parts = np.dtype(dtype).itemsize, [np.zeros(0, dtype)]
    for packed, size in zip(data, sizes):
        plain = np.frombuffer(pa.decompress(packed, size * width, "zstd"), np.uint8)
        parts.append(np.ascontiguousarray(plain.reshape(width, size).T).view(dtype).ravel())
    return np.concatenate(parts)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words, the words of all texts as places in them, and each text's number of tokens.

    The last key stands for the end that closes every text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    full = pc.greater(pc.binary_length(words), 0)
    text, coded = text[full.to_numpy(zero_copy_only=False)], words.filter(full).dictionary_encode()
    keys = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    sequence = np.full(len(text) + len(texts), len(keys), np.int32)
    sequence[np.arange(len(text)) + text] = coded.indices.to_numpy()
    return np.append(keys, np.uint64(0)) | np.uint64(1), sequence, np.bincount(text, minlength=len(texts)) + 1


def _grams(word_keys: np.ndarray, sequence: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the keys of the distinct n-grams, and the place in them of the one that ends at each token.

    No n-gram reaches over the end of a text; what follows an end has the end alone as its context.
    """
    end = len(word_keys) - 1
    after_end = np.append(True, sequence[:-1] == end)
    keys, places = word_keys, sequence.astype(np.int64)
    yield keys, places
    for size in range(2, order + 1):
        context = np.where(after_end, len(keys), np.append(0, places[:-1]))
        codes, places = np.unique(context * len(word_keys) + sequence, return_inverse=True)
        context_keys = np.append(keys, word_keys[end])[codes // len(word_keys)]
        keys = (context_keys * np.uint64(0x9E3779B97F4A7C15) + word_keys[codes % len(word_keys)]) ^ np.uint64(size << 8)
        keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        keys = (keys ^ keys >> np.uint64(32)) & ~np.uint64(1)  # only keys of words are odd
        yield keys, places


def _in_key_order(grams: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all orders, sorted, and where each stood."""
    keys = np.concatenate([found for found, _ in grams])
    sort = np.argsort(keys, kind="stable")
    return keys[sort], sort


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches with a number of their own, the same whenever the same rows are read again."""
    for number, batch in enumerate(batches):
        if batch.num_rows:
            yield (TaskContext.get().partitionId() << 32) + number, batch
            pa.default_memory_pool().release_unused()


def _count_grams(docs: DataFrame, order: int) -> DataFrame:
    """For every document, how often each of its n-grams occurs in the learning documents.

    `docs` has id, text and role. It is read twice, once for the n-grams and once for the
    texts that their sums are looked up for; a table that changes in between is an error. The result
    has id, role, one array per order (`all1`, ...) with a count per token and, for the
    deleted documents, arrays over the counted documents only (`kept1`, ...). Rows without a
    role hold totals.
    """
    bounded_batches(docs.sparkSession, BATCH_MEGABYTES)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    route_bits = (size // ROUTE_BYTES).bit_length()
    id_type = docs.schema["id"].dataType.simpleString()
    names = [f"{part}{size}" for part in ("all", "kept") for size in range(1, order + 1)]
    gram_ddl = "route int, batch long, size int, keys binary, counted binary, deleted binary"
    sum_ddl = "route int, batch long, size int, total binary, kept binary"
    text_ddl = f"batch long, id {id_type}, role int, size int, tokens binary, word_keys binary"
    count_ddl = f"id {id_type}, role int, " + ", ".join(f"{name} array<long>" for name in names)
    gram_schema, sum_schema, text_schema, count_schema = map(arrow_schema, (gram_ddl, sum_ddl, text_ddl, count_ddl))

    def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def send_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in _named(batches):
            word_keys, sequence, lengths = _tokens(batch.column("text"))
            grams = list(_grams(word_keys, sequence, order))
            keys, sort = _in_key_order(grams)
            roles = np.repeat(batch.column("role").to_numpy(), lengths)
            own = [np.concatenate([np.bincount(places[roles == role], minlength=len(found)) for found, places in grams])
                   [sort].astype(np.int32) for role in (COUNTED, DELETED)]
            cuts = [0]
            if route_bits:
                cuts = np.searchsorted(keys, np.arange(1 << route_bits, dtype=np.uint64) << np.uint64(64 - route_bits))
            yield batch_of([(route, name, end - start, *[_pack(values[start:end]) for values in (keys, *own)])
                            for route, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(keys)])) if end > start],
                           gram_schema)

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in _named(batches):
            word_keys, sequence, lengths = _tokens(batch.column("text"))
            texts = np.split(sequence, np.cumsum(lengths)[:-1])
            ids, roles = batch.column("id").to_pylist(), batch.column("role").to_pylist()
            rows = [(name, id_, role, len(text), _pack(text), None) for id_, role, text in zip(ids, roles, texts)]
            yield batch_of([(name, None, None, len(word_keys), None, _pack(word_keys)), *rows], text_schema)

    def add_up(grams: pa.Table) -> pa.Table:
        sizes = grams["size"].to_pylist()
        keys, counted, deleted = (_unpack(grams[name].to_pylist(), sizes, dtype) for name, dtype in
                                  (("keys", np.uint64), ("counted", np.int32), ("deleted", np.int32)))
        distinct, places = np.unique(keys, return_inverse=True)
        counted, deleted = (np.bincount(places, own, len(distinct)).astype(np.int64) for own in (counted, deleted))
        rows = [(route, name, len(asked), _pack((counted + deleted)[asked]), _pack(counted[asked]))
                for route, name, asked in zip(grams["route"].to_pylist(), grams["batch"].to_pylist(),
                                              np.split(places, np.cumsum(sizes)[:-1]))]
        words = (distinct & np.uint64(1)).astype(bool)
        totals = np.array([counted[words].sum(), deleted[words].sum(), np.sum(words & (counted + deleted > 0))])
        return pa.Table.from_batches([batch_of([*rows, (0, -1, len(totals), _pack(totals), None)], sum_schema)])

    def look_up(texts: pa.Table, sums: pa.Table) -> pa.Table:
        sums = sums.sort_by("route")
        sizes = sums["size"].to_pylist()
        in_order = _unpack(sums["total"].to_pylist(), sizes, np.int64)
        if not texts.num_rows and sums["batch"][0].as_py() < 0:
            return pa.Table.from_pylist([{"all1": in_order.reshape(-1, 3).sum(axis=0).tolist()}], count_schema)
        words, texts = texts.filter(pc.is_null(texts["tokens"])), texts.filter(pc.is_valid(texts["tokens"]))
        word_keys = _unpack(words["word_keys"].to_pylist(), words["size"].to_pylist(), np.uint64)
        sequence = _unpack(texts["tokens"].to_pylist(), texts["size"].to_pylist(), np.int32)
        lengths, deleted = texts["size"].to_numpy().astype(int), texts["role"].to_numpy() == DELETED
        grams = list(_grams(word_keys, sequence, order))
        _, sort = _in_key_order(grams)
        if len(sort) != len(in_order):
            raise ValueError("the documents changed while they were read")
        total, kept = np.empty_like(in_order), np.empty_like(in_order)
        total[sort], kept[sort] = in_order, _unpack(sums["kept"].to_pylist(), sizes, np.int64)
        found, start = {}, 0
        for size, (keys, places) in enumerate(grams, 1):
            found[f"all{size}"] = _lists(total[start + places], lengths)
            places = places[np.repeat(deleted, lengths)]
            found[f"kept{size}"] = _lists(kept[start + places], np.where(deleted, lengths, 0))
            start += len(keys)
        return pa.table([texts["id"], texts["role"], *[found[name] for name in names]], schema=count_schema)

    docs = docs.select("id", "text", "role")
    sums = docs.mapInArrow(send_grams, gram_ddl).groupBy("route").applyInArrow(add_up, sum_ddl)
    return docs.mapInArrow(send_texts, text_ddl).groupBy("batch").cogroup(sums.groupBy("batch")) \
        .applyInArrow(look_up, count_ddl)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values))


def _estimates(batch: pa.RecordBatch, part: str, order: int, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's relative frequency after contexts of every length, uniform first, and the mixing cell it is in."""
    lengths = batch.column(f"{part}1").value_lengths().to_numpy()
    lengths = lengths[lengths > 0]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    counts = [batch.column(f"{part}{size}").flatten().to_numpy() for size in range(1, order + 1)]
    before = np.arange(len(counts[0])) - 1
    before[starts] = ends - 1  # a text begins after an end
    context = np.full(len(before), tokens)
    shares, cell = [np.full(len(before), 1 / (words + 1))], np.zeros(len(before), np.int64)
    for size, found in enumerate(counts, 1):
        if size > 1:
            context = counts[size - 2][before]
            context[starts] = counts[0][ends - 1]
        shares.append(found / np.maximum(context, 1))
        cell = np.where(context > 0, size * BITS + np.frexp(context.astype(float))[1], cell)
    return np.stack(shares, axis=1), cell


def _first_weights(order: int) -> np.ndarray:
    """Equal weights for every order whose context is known."""
    known = np.arange(order + 1) <= np.arange((order + 1) * BITS)[:, None] // BITS
    return known / known.sum(axis=1, keepdims=True)


def fit_mixture(counts: DataFrame, order: int) -> Mixture:
    """Learn the mixing weights from the deleted documents by expectation-maximisation.

    Each round is one pass over their counts, which returns a sum per cell. One more token per
    known order is added to every cell, so no weight vanishes and unseen words stay possible.
    """
    counted, deleted, words = (counts.where("role is null").agg(*[
        F.coalesce(F.sum(F.col("all1")[i]), F.lit(0)) for i in range(3)]).first())
    first = weights = _first_weights(order)
    learning = counts.where(F.col("role") == DELETED)

    for _ in range(EM_ROUNDS):
        def expect(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(weights)
            for batch in batches:
                shares, cell = _estimates(batch, "kept", order, counted, words)
                mixed = shares * weights[cell]
                mixed /= mixed.sum(axis=1, keepdims=True)
                for k in range(order + 1):
                    total[:, k] += np.bincount(cell, mixed[:, k], len(total))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": place, "value": total.ravel()[place]})

        expected = (first > 0).astype(float)
        for place, value in learning.mapInArrow(expect, "place long, value double").groupBy("place") \
                .agg(F.sum("value")).collect():
            expected.ravel()[place] += value
        weights = expected / expected.sum(axis=1, keepdims=True)
    return Mixture(counted + deleted, words, weights)


def score_documents(docs: DataFrame, learn_from: Column, order: int = 3) -> DataFrame:
    """The log10 probability of every text under a model of the documents that `learn_from` selects.

    `docs` has doc_id and text; words are lower-cased from A to Z, and an end that closes
    each text counts as a token. Returns doc_id, n_tokens, n_known (tokens among the learning
    ones), train_tokens, base_score (single words with 0.1 added to each count) and
    score. A tenth of the learning documents, dealt by text so that copies stay together,
    sets the mixing weights. A null text is empty, and a null in `learn_from` means no.
    Repeated rows and null ids stay. A task holds a batch of texts, one at least. `docs` is read
    twice and must give the same rows in the same order, as a stored table does.
    """
    text = whole_text("text")
    role = F.when(~F.coalesce(learn_from, F.lit(False)), HELD_OUT) \
        .when(F.pmod(F.xxhash64(text), F.lit(10)) == 0, DELETED).otherwise(COUNTED)
    texts = docs.select(F.col("doc_id").alias("id"), text.alias("text"), role.alias("role"))
    counts = stored(_count_grams(texts, order), "grams", compression="zstd")
    model = fit_mixture(counts, order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shares, cell = _estimates(batch, "all", order, model.tokens, model.words)
            found, lengths = batch.column("all1").flatten().to_numpy(), batch.column("all1").value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            base = np.log10((found + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            mixed = np.log10((shares * model.weights[cell]).sum(axis=1))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(lengths.astype(np.int64)),
                pa.array(np.add.reduceat((found > 0).astype(np.int64), starts)),
                pa.array(np.full(len(lengths), model.tokens)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(mixed, starts)),
            ], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return counts.where("role is not null").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
