"""Plain single-machine versions of the document operators, to compare small results with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import xxhash

ASCII_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, size=3):
    tokens = words((text or "").translate(ASCII_LOWER))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + size]) for i in range(max(1, len(tokens) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """Smallest reachable id per row of [(id, fingerprint)], by comparing all pairs."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    distinct = {}
    for i, fp in prints:
        if fp in distinct:
            root[max(find(i), find(distinct[fp]))] = min(find(i), find(distinct[fp]))
        distinct.setdefault(fp, i)
    values = list(distinct.items())
    for k, (a, i) in enumerate(values):
        for b, j in values[k + 1:]:
            if (a ^ b).bit_count() <= distance:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in prints}


def quality(text):
    tokens, windows = words(text), defaultdict(list)
    for i in range(len(tokens) - 7):
        windows[tuple(tokens[i:i + 8])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {"n_words": len(tokens), "word_chars": sum(map(len, tokens)),
            "n_symbols": sum(c in "#*$%&|<>" for c in text or ""), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)}


def repeats(rows, size=100):
    """{id: (bytes, removed, spans, digest of the rest)} for [(id, text)]."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - size + 1):
            window = data[at:at + size]
            if window in seen:
                gone[at:at + size] = b"\1" * size
            seen.add(window)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest())
    return out


def maximal_repeats(strings, size):
    """{(length, places)} of the strings of at least `size` bytes that no byte before or after all of them extends."""
    places = {}
    for k, s in enumerate(strings):
        for i in range(len(s)):
            for end in range(i + size, len(s) + 1):
                places.setdefault(s[i:end], []).append((k, i))
    return {(len(part), tuple(at)) for part, at in places.items()
            if len({strings[k][i - 1] if i else (k,) for k, i in at}) > 1
            and len({(strings[k] + bytes(1))[i + len(part)] or (k,) for k, i in at}) > 1}


def licenses(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    found = [(i, label) for name, label in (("mit license", "mit"), ("apache license", "apache"),
                                            ("general public license", "gpl"))
             for i in range(len(tokens)) if tokens[i:i + len(name.split())] == name.split()]
    at = [i for i, _ in found]
    return len(tokens), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def check_packing(pieces, ids_of, window=2048):
    """Every id of every document in one piece, sequences without gaps, little padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert by_doc.keys() == ids_of.keys()
    for doc, ids in ids_of.items():
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p["start"]):
            part = ids[at:at + p["length"]]
            assert (p["start"], p["doc_tokens"]) == (at, len(ids)) and p["length"] > 0
            assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
            at += p["length"]
        assert at == len(ids)
    lengths = Counter()
    for sequence, parts in by_sequence.items():
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == lengths[sequence]
            lengths[sequence] += p["length"]
    assert max(lengths.values()) <= window
    return sum(window - n for n in lengths.values())
