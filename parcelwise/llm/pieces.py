"""SentencePiece encoding that keeps track of the original text.

The text is normalised through the model's compiled character map: at each place the
longest known prefix is replaced, and every normalised byte remembers the source byte it
came from. The model's pieces are laid over the normalised text, so each piece projects to
a span of bytes in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from parcelwise.llm.common import bounded_batches, whole_text

SPACE = "▁"  # how pieces write a space
KEPT = 300_000  # words that a worker remembers before it starts anew


class CharacterMap:
    """The compiled map of a model: a double-array trie from byte prefixes to replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of `data[at:]`."""
        if not self.units:
            return None
        found, node = None, self._first_child(0)
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            ends_here = unit >> 8 & 1
            node ^= self._offset(unit)
            if ends_here:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found

    def _first_child(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << (unit >> 6 & 8)


def normalise(text: str, characters: CharacterMap, trim: bool = False, prefix: bool = True) -> tuple[str, np.ndarray]:
    """The normalised text and, for each of its bytes and its end, the source byte.

    Spaces become the piece marker, one is put before the text if `prefix`, and `trim`
    drops spaces at both ends and repeated ones.
    """
    data, marker = text.encode("utf-8", "replace"), SPACE.encode()
    if not characters.units and not trim:
        widths = np.where(np.frombuffer(data, np.uint8) == 32, len(marker), 1)
        source = np.repeat(np.arange(len(data)), widths)
        plain = data.decode().replace(" ", SPACE)
        return (SPACE + plain if prefix and data else plain,
                np.concatenate([np.zeros(len(marker) if prefix and data else 0, np.int64), source, [len(data)]]))
    out, source, at = bytearray(), [], 0
    while at < len(data):
        width = next((n for n, most in ((1, 0x80), (2, 0xE0), (3, 0xF0)) if data[at] < most), 4)
        length, new = characters.longest(data, at) or (width, data[at:at + width])
        for byte in (new[i:i + 1] for i in range(len(new))):
            if byte == b" " and trim and (not out or out.endswith(marker)):
                continue
            added = marker if byte == b" " else byte
            out += added
            source += [at] * len(added)
        at += length
    end = len(data)
    while trim and out.endswith(marker):
        end = source[-1]
        del out[-len(marker):], source[-len(marker):]
    if prefix and out:
        out[:0], source[:0] = marker, source[:1] * len(marker)
    return out.decode(), np.array([*source, end], np.int64)


class Encoder(dict):
    """Piece ids by word, as bytes; words are encoded by the model when first met."""

    def __init__(self, path: str) -> None:
        super().__init__()
        store, name = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
        with store.open_input_file(name) as source:
            content = source.read()
        spec = sentencepiece_model_pb2.ModelProto.FromString(content)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.characters = CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        self.trim = spec.normalizer_spec.remove_extra_whitespaces
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        # Bytes of the normalised text that a piece covers; a byte piece covers one.
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces])
        if not spec.trainer_spec.byte_fallback or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces):
            raise ValueError("the model needs byte fallback and pieces that end before a space")
        self.plain = not self.characters.units and not self.trim and self.prefix
        self.numerals = [str(i) for i in range(len(spec.pieces))]

    def __missing__(self, word: str) -> bytes:
        if len(self) > KEPT:
            self.clear()
        ids = self.model.encode(word) if word else [self.model.piece_to_id(SPACE)]
        self[word] = data = np.array(ids, np.int32).tobytes()
        return data

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first source byte and end source byte of each piece."""
        normalised, source = normalise(text, self.characters, self.trim, self.prefix)
        if not self.plain:
            ids = np.array(self.model.encode(text), np.int32)
        elif not normalised:
            ids = np.zeros(0, np.int32)
        else:
            # No piece reaches over the end of a word, so words are encoded one by one.
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", normalised)] if SPACE * 2 in normalised \
                else normalised[1:].split(SPACE)
            ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        ends = np.cumsum(self.widths[ids])
        return ids, source[ends - self.widths[ids]], source[ends]


_ENCODERS: dict[str, Encoder] = {}  # by path; a worker loads a model once for all its tasks


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, `ids`, `starts` and `ends` in source bytes, `ids_text` and `decoded`.

    Ids equal the model's own, without begin or end ids; `ids_text` has them joined by commas,
    and `decoded` is the model's text for them. A null text counts as empty: no ids and an
    empty decoded text. Repeated rows stay, and other columns are not read.
    """
    bounded_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _ENCODERS:
            _ENCODERS[model_path] = Encoder(model_path)
        encoder = _ENCODERS[model_path]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [encoder.encode(text) for text in part.column(1).to_pylist()]
                lists = [pa.ListArray.from_arrays(
                    np.cumsum([0, *(len(f[0]) for f in found)], dtype=np.int32),
                    pa.array(np.concatenate([f[k] for f in found]).astype(np.int32))) for k in range(3)]
                ids = [f[0].tolist() for f in found]
                decoded = encoder.model.decode(ids)
                joined = [",".join(map(encoder.numerals.__getitem__, i)) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *lists, pa.array(joined, pa.string()), pa.array(decoded, pa.string())],
                    names=["id", "ids", "starts", "ends", "ids_text", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {dict(texts.dtypes)['id']}, ids array<int>, starts array<int>, "
                                    "ends array<int>, ids_text string, decoded string").withColumnRenamed("id", id_col)
