"""Web archives as Zstandard-compressed WARC files, written and read on the executors.

An archive (``.warc.zst``) starts with a skippable frame that holds the
compression dictionary, followed by one frame per record. Tasks write archives
of their own, each with a dictionary trained on its first pages. A payload
that several pages share is stored once, and the other pages refer to it.

Archives are listed in a manifest that Spark commits after they are closed. An
archive that a lost or repeated task left behind is not listed and never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir, read_table, scratch_dir

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 128 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 256
DICTIONARY_SAMPLE_BYTES = 4 << 20

_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE = 0x184D2A50
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_CHUNK = 1 << 20

MANIFEST = "path string, records bigint, bytes bigint"
RECORD = pa.schema(
    [(name, pa.string()) for name in ("path", "record_type", "record_id", "refers_to", "target_uri")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())]
)


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in headers.items() if v is not None]]
    # Line breaks inside a value, such as a broken URL, would end the header early.
    lines = [" ".join(line.splitlines()) for line in [*lines, f"Content-Length: {len(block)}"]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


def page_record(page_id: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """A response record with the page's payload, or a revisit record that refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _record("response", headers, http.encode() + payload)
    headers |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    return _record("revisit", headers, http.encode())


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # too little to learn from
        return None


class ArchiveWriter:
    """One archive: the dictionary's frame, then a frame per record."""

    def __init__(self, out: io.IOBase, samples: list[bytes]):
        self.out, self.records, self.size = out, 0, 0
        dictionary = _dictionary(samples)
        if dictionary is not None:
            content = dictionary.as_bytes()
            self._write(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))
        self.records += 1


def _open_location(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return FileSystem.from_uri(uri)


def _pages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, bytes]]:
    for batch in batches:
        for page_id, url, html, refers_to in zip(*[batch[c] for c in ("page_id", "url", "html", "refers_to")], strict=True):
            payload = (html or "").encode("utf-8", "replace")
            yield payload, page_record(page_id or None, url, payload, refers_to or None)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; returns their manifest.

    Of pages with equal payloads of at least 1,000 bytes, the one with the
    largest ``page_id`` is stored as response and the others as revisits of
    it; smaller payloads are stored with each page. A null ``html`` is an empty
    payload, and a page without an id is always a response. ``folder`` must be
    one that all executors can write to.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("string").alias("id"), "page_id", "url", "html")
    keyed = keyed.withColumn("digest", F.sha1(payload))
    large = keyed.where(F.octet_length(payload) >= MIN_SHARED_BYTES).select("id", "page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = skew_join(large, stored, "digest").where(F.col("page_id") < F.col("stored"))
    revisits = revisits.select("id", "digest", F.col("stored").cast("string").alias("refers_to")).distinct()
    records = keyed.join(revisits, ["id", "digest"], "left").select(F.col("id").alias("page_id"), "url", "html", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open_location(folder)
        store.create_dir(root)
        pending, more = _pages(batches), True
        while more:
            first, held = [], 0
            while more and len(first) < DICTIONARY_PAGES and held < DICTIONARY_SAMPLE_BYTES:
                page = next(pending, None)
                more = page is not None
                if more:
                    first.append(page)
                    held += len(page[0])
            if not first:
                return
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                archive = ArchiveWriter(out, [record for _, record in first])
                for _, record in first:
                    archive.add(record)
                while more and archive.size < ARCHIVE_BYTES:
                    page = next(pending, None)
                    more = page is not None
                    if more:
                        archive.add(page[1])
            yield pd.DataFrame([(f"{folder}/{name}", archive.records, archive.size)], columns=["path", "records", "bytes"])

    records.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _frames(source: io.IOBase) -> Iterator[bytes]:
    """Decompressed frames of an archive, one at a time; raises ZstdError or EOFError on broken data."""
    data = source.read(_CHUNK)
    dictionary = None
    while data:
        while len(data) < 8 and (more := source.read(_CHUNK)):
            data += more
        magic, length = struct.unpack("<II", data[:8].ljust(8, b"\0"))
        if magic & ~0xF == _SKIPPABLE:
            while len(data) < 8 + length:
                if not (more := source.read(_CHUNK)):
                    raise EOFError("the archive ends inside a skippable frame")
                data += more
            content, data = data[8 : 8 + length], data[8 + length :] or source.read(_CHUNK)
            if magic == _DICTIONARY_FRAME and dictionary is None:
                if content.startswith(_FRAME_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(_CHUNK)):
                raise EOFError("the archive ends inside a record")
        data = frame.unused_data or source.read(_CHUNK)
        yield b"".join(parts)


def _headers(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict[str, object]:
    """Fields of one record; ``error`` says which header or length does not hold, if any."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = _headers(lines)
    out = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
    }
    length = fields.get("content-length", "")
    if not version.startswith("WARC/1."):
        return out | {"error": "not a WARC record"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"error": "the record's length differs from its Content-Length"}
    if not out["record_type"] or not out["record_id"]:
        return out | {"error": "the record has no type or no id"}
    if not fields.get("content-type", "").startswith("application/http"):
        return out
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http.decode("latin-1").split("\r\n")[1:]).get("content-length", "")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    try:
        digest = base64.b32decode(stated).hex()
    except ValueError:
        return out | {"error": "the payload digest is not a SHA-1 in base 32"}
    out |= {"payload_bytes": int(size) if size.isdecimal() else len(payload), "payload_digest": digest}
    if out["record_type"] == "response":
        if out["payload_bytes"] != len(payload):
            return out | {"error": "the payload's length differs from its HTTP header"}
        if hashlib.sha1(payload).hexdigest() != digest:
            return out | {"error": "the payload does not match its digest"}
        out["payload"] = payload
    return out


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives in column ``path``, one row each.

    A record whose headers, lengths or digest do not hold keeps its row, with
    the reason in ``error``. Broken compression ends the reading of that
    archive with such a row. Archives are read in chunks, a record at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, place = _open_location(path)
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as source:
                try:
                    for frame in _frames(source):
                        rows.append({"path": path} | parse_record(frame))
                        if not with_payload:
                            rows[-1].pop("payload", None)
                        held += len(frame) if with_payload else 500
                        if held > _CHUNK * 16:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                except (EOFError, zstandard.ZstdError) as broken:
                    rows.append({"path": path, "error": str(broken)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(read, from_arrow_schema(RECORD))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and list the archives' records as read back.

    ``folder`` defaults to a fresh one below the session's checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder or scratch_dir(spark, "archives"))
    records = read_archives(manifest, with_payload=False)

    def page(name: str):
        return F.expr(f"try_cast(substring({name}, {len(_ID) + 1}) AS bigint)")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "error",
    )
