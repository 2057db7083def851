"""WARC archives with an index: written once, then read by sorted byte ranges.

Writing returns an index row for each record with its archive, offset, length, URL and
payload digest. Reading takes any selection of index rows, sorts them by archive and
offset, and fetches neighbouring records with one range read. Archives are gzipped record
by record, so each range decompresses on its own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.common import bounded_batches, stored, whole_text

INDEX = "id string, url string, archive string, offset long, length long, payload_bytes long, payload_digest string"
RECORD = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, " \
         "payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GAP, READ = 64 << 10, 8 << 20  # bytes skipped inside a read, and the most bytes of one


def digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(record_id: str) -> str:
    return f"<urn:record:{quote(record_id, safe='')}>"


def record(record_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzipped record: the full response, or a revisit that carries only its headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(record_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([] if refers_to is None else [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT}"]),
        f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """The fields of a gzipped record, payload included."""
    from urllib.parse import unquote

    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    refers = fields.get("WARC-Refers-To")
    if fields["WARC-Type"] == "response" and f"sha1:{digest(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"id": unquote(fields["WARC-Record-ID"][12:-1]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": refers and unquote(refers[12:-1]),
            "payload_bytes": int(stated["Content-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:],
            "payload": payload}


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row under `folder` and return the index, itself stored.

    Of rows with equal payloads of at least `min_revisit_bytes` bytes, the one with the
    smallest id is a response and the others revisit it. Null payloads are empty, null URLs
    too. Rows repeated under the responding id are responses again; rows without an id have
    an empty one and revisit a row that has one. Each task writes its own archives, and only
    those named in the index count, so a task that is run again does no harm.
    """
    bounded_batches(pages.sparkSession)
    ids = F.col(id_col)
    payloads = pages.select(ids.alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                            whole_text(payload_col).alias("payload")) \
        .withColumn("same", F.sha2("payload", 256))
    first = payloads.groupBy("same").agg(F.min("id").alias("first_id"))
    revisits = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    rows = payloads.join(first, "same").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
        F.when(revisits, F.col("first_id").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        path, out, offset = f"{root}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                payload = row.payload.encode("utf-8", "replace")
                data = record(row.id, row.url, payload, row.refers_to, date)
                out.write(data)
                index.append((row.id, row.url, path, offset, len(data), len(payload), digest(payload)))
                offset += len(data)
            yield pd.DataFrame(index, columns=["id", "url", "archive", "offset", "length", "payload_bytes",
                                               "payload_digest"])
        if out is not None:
            out.close()

    return stored(rows.mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the given index rows name, fetched by coalesced range reads."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = fs.FileSystem.from_uri(folder)[0] if ":" in folder else fs.LocalFileSystem()
        for batch in batches:
            ranges: list[list] = []  # archive, start, end, records
            for archive, start, length in zip(batch["archive"], batch["offset"], batch["length"], strict=True):
                last = ranges[-1] if ranges else None
                if last and last[0] == archive and start - last[2] <= GAP and start + length - last[1] <= READ:
                    last[2] = max(last[2], start + length)
                    last[3].append((start, length))
                else:
                    ranges.append([archive, start, start + length, [(start, length)]])
            for archive, start, end, records in ranges:
                with store.open_input_file(archive) as source:
                    data = source.read_at(end - start, start)
                yield pd.DataFrame([parse(data[at - start: at - start + length]) for at, length in records])

    located = index.select("archive", "offset", "length")
    return located.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset") \
        .mapInPandas(read, RECORD)
