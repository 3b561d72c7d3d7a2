"""WARC archives of web pages: parallel writing with revisits, and a sequential reader.

Each task writes its pages to an archive of its own below a shared folder, one gzip member
per record. The reader inflates an archive piece by piece, frames records by their content
length and verifies their digests, so its memory follows the largest record. Pages whose
payload occurs elsewhere are written as revisits, which hold headers only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.session import cut_lineage, new_run_dir, read_table

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, "
           "payload_digest string, refers_to bigint, payload binary")
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("refers_to", pa.int64()), ("payload", pa.binary())])
_ARCHIVES = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


class WarcError(ValueError):
    """An archive that is cut off, badly framed, or holds other bytes than its digests say."""


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str) -> bytes:
    """One gzip member: a response record, or a revisit of page `refers_to`."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
            "WARC-Record-ID": _record_id(page_id), "WARC-Payload-Digest": _sha1(payload),
            "WARC-Block-Digest": _sha1(block)}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + member.flush()


def members(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one by one."""
    inflate, parts, data = zlib.decompressobj(31), [], stream.read(chunk)
    started = False
    while data:
        started = True
        try:
            parts.append(inflate.decompress(data))
        except zlib.error as e:
            raise WarcError(f"damaged gzip member: {e}") from e
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts, started = zlib.decompressobj(31), [], False
        data = data or stream.read(chunk)
    if started:
        raise WarcError("the last gzip member is cut off")


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def decode_record(member: bytes) -> tuple:
    """The columns of RECORDS from one inflated member, its digests verified."""
    head, found, rest = member.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise WarcError("no record header")
    named = _fields(head)
    length = int(named["content-length"])
    block = rest[:length]
    if rest[length:] != b"\r\n\r\n":
        raise WarcError("the content length does not frame the record")
    if _sha1(block) != named["warc-block-digest"]:
        raise WarcError(f"block digest of {named['warc-record-id']} differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    original = named.get("warc-refers-to")
    if original is None and _sha1(payload) != named["warc-payload-digest"]:
        raise WarcError(f"payload digest of {named['warc-record-id']} differs")
    return (_page_id(named["warc-record-id"]), named.get("warc-target-uri"), named["warc-type"],
            int(_fields(http)["content-length"]), _hex(named["warc-payload-digest"]),
            None if original is None else _page_id(original), payload if original is None else None)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, html and `refers_to`: the page that holds the payload, if not this one.

    Of equal payloads of `least_bytes` or more, the largest page_id holds it. Repeated rows of
    that page each hold it, as do pages without an id if no other has one.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    shared = (pages.where(F.length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
              .select(F.col("digest").alias("of"), "holder"))
    refers_to = F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    return (pages.join(shared, F.col("digest") == F.col("of"), "left")
            .select("page_id", "url", "html", refers_to.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html, refers_to) as WARC archives; return path, records and bytes.

    `folder` is any location that pyarrow reaches from every executor. Each attempt of a task
    writes a file of its own and only finished attempts are listed, so a lost executor leaves
    at most an unlisted file behind. The list is kept in the checkpoint folder.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns)):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                data = encode_record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), date)
                out.write(data)
                records, size = records + 1, size + len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": f"{folder}/{name}", "records": records, "bytes": size}], schema=_ARCHIVES)

    rows = pages.select("page_id", "url", "html", "refers_to")
    return cut_lineage(rows.mapInArrow(run, "path string, records bigint, bytes bigint"))


def read_archives(archives: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """The records of the archives listed in `path`; damaged archives raise WarcError."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, held = [], 0
                for member in members(stream):
                    rows.append(decode_record(member))
                    held += len(member)
                    if held >= batch_bytes:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return archives.select("path").mapInArrow(run, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORDS.types)], schema=_RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and say how each page was recorded."""
    pages = with_revisits(read_table(spark, data_dir, "pages"))
    archives = write_archives(pages, new_run_dir(spark, "warc"))
    return read_archives(archives).drop("payload", "url")
