"""Token counts from a byte-pair vocabulary compiled to a deterministic transducer.

A byte-pair encoding is the only way to write a piece of text so that every two
neighbouring tokens are stable, that is, encode to themselves when joined. So the last
token of every prefix follows from the prefixes before it. A state of the transducer holds
the places where a token may still have begun: how far the vocabulary matches from there,
the token that ends there, and the count of tokens up to there. Reading a byte leads to
one next state, and the transition carries the change in the token count. States are
compiled when first met and kept.

A text is cut where a visible character is followed by white space. There every state
leads back to the start, so the map of a chunk from state to state is constant, and maps
compose by adding their counts. A text of any length is counted in bounded memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as fs
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import bounded_batches, whole_text

# How byte-level vocabularies split text before merging: contractions, then runs of
# letters, digits or other signs with a leading space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT = 400_000  # pieces and transitions that a worker remembers before it starts anew
CHUNK = 1 << 20  # characters


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes to ids, and the special strings, of a byte-level tokenizer file."""
    store, name = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    with store.open_input_file(name) as source:
        spec = json.loads(source.read())
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Byte-level files write printable bytes as themselves and the others from code 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
            if token not in special}, special


class CountingTransducer:
    """Counts the tokens of a piece by walking compiled transitions byte by byte."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self.ids = vocabulary
        self.begun = {t[:n] for t in vocabulary for n in range(1, len(t))}
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state is a tuple of (bytes since a place, token that ends there, count there).
        self.states: dict[tuple, int] = {((b"", None, 0),): 0}
        self.places: list[tuple] = list(self.states)
        self.steps: dict[int, tuple[int, int]] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """The byte-pair encoding of a few bytes: the earliest learned pair merges first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while True:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:], strict=False)]
            if not ranks or min(ranks) == len(self.ids):
                return parts
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, last: bytes | None, token: bytes) -> bool:
        """Whether a token can follow another one in an encoding."""
        if last is None:
            return True
        pair = (last, token)
        if pair not in self.stable:
            self.stable[pair] = self.merge(last + token) == [last, token]
        return self.stable[pair]

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the token count for a byte read in a state."""
        alive, last, count = [], None, 0
        for since, before, at in self.places[state]:
            grown = since + bytes((byte,))
            if last is None and grown in self.ids and self.fits(before, grown):
                last, count = grown, at + 1
            if grown in self.begun:
                alive.append((grown, before, at))
        places = (*((grown, before, at - count) for grown, before, at in alive), (b"", last, 0))
        if places not in self.states:
            self.states[places] = len(self.places)
            self.places.append(places)
        step = self.steps[state << 8 | byte] = self.states[places], count
        return step

    def count(self, piece: bytes) -> int:
        if len(self.steps) > KEPT or len(self.stable) > KEPT:
            self.reset()
            self.stable.clear()
        state, total, steps = 0, 0, self.steps
        for byte in piece:
            state, change = steps.get(state << 8 | byte) or self.compile_step(state, byte)
            total += change
        return total


class PieceCounts(dict):
    """Token counts by piece, computed by the transducer when first asked for."""

    def __init__(self, transducer: CountingTransducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        if len(self) > KEPT:
            self.clear()
        count = self[piece] = self.transducer.count(piece.encode("utf-8", "replace"))
        return count


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """Parts of a text, cut behind about `size` characters before white space that ends a word."""
    cut, start = regex.compile(r"(?<=[\p{L}\p{N}])(?=[ \n])"), 0
    while len(text) - start > size and (found := cut.search(text, start + size)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:] if start else text


def counter(path: str):
    """A function from text to token count for the tokenizer file at `path`."""
    vocabulary, special = read_vocabulary(path)
    counts, split = PieceCounts(CountingTransducer(vocabulary)), regex.compile(SPLIT)
    apart = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(text: str) -> int:
        total = 0
        if apart and any(s in text for s in special):
            total, text = len(apart.findall(text)), apart.split(text)
        for part in [text] if isinstance(text, str) else text:
            for chunk in chunks(part):
                total += sum(map(counts.__getitem__, split.findall(chunk)))
        return total

    return count


_COUNTERS: dict = {}  # by path; a worker compiles a vocabulary once for all its tasks


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id, `n_bytes`, `n_tokens` and `over_limit`.

    Counts equal those of the tokenizer file's own library without added tokens; special
    strings inside a text count as one token. Null and empty texts have none. Repeated
    rows stay, and other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer_path not in _COUNTERS:
            _COUNTERS[tokenizer_path] = counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([_COUNTERS[tokenizer_path](t) for t in texts], dtype="int64")

    text = whole_text(text_col)
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
