"""Web pages as WARC archives.

Records are dealt into shards by page id, written in id order, and a shard's
files are closed at a compressed size.  Headers, record ids and digests are
made anew from the page, so the same pages always give the same files.  A page
whose payload equals that of an earlier one becomes a ``revisit`` record that
names the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import shards
from tripwire.llm.storage import stored

PAGES_PER_SHARD = 4_000
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 4 << 20


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages that repeat the payload of a smaller page id."""
    html = F.coalesce("html", F.lit(""))
    payloads = stored(pages.where(F.col("page_id").isNotNull() & (F.octet_length(html) >= least_bytes))
                      .select("page_id", F.sha1(html.cast("binary")).alias("digest")), "payloads")
    first = (payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                            F.max("page_id").alias("_last"))
             .where(F.col("refers_to") < F.col("_last")).drop("_last"))
    return (payloads.join(first, "digest").where(F.col("page_id") > F.col("refers_to"))
            .distinct())


def _header(fields: list[tuple[str, object]]) -> bytes:
    """Header lines; line breaks and other control characters in a value become spaces."""
    return "".join(f"{k}: {re.sub('[\x00-\x1f\x7f]', ' ', str(v))}\r\n"
                   for k, v in fields if v is not None).encode() + b"\r\n"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its payload and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"),
                                            ("Content-Length", len(payload))])
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id, digest)), ("WARC-Date", date),
        ("WARC-Target-URI", url or f"urn:page:{page_id}"), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)),
                   ("Refers-To-Page-ID", refers_to)]
    fields += [("Page-ID", page_id), ("Page-URL-Missing", "yes" if url is None else None),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + _header(fields) + block + b"\r\n\r\n"


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", pages_per_shard: int = PAGES_PER_SHARD,
                   file_bytes: int = FILE_BYTES, level: int = 4) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder`` as gzipped WARC files.

    Of equal payloads of at least ``least_bytes``, the smallest page id's is a
    response and greater ids revisit it.  A null page is an empty payload.  Rows
    with a null id, and rows that repeat the id and payload of a response, are
    responses too.  Null ids come first.  An empty table gives no files.
    ``date`` is that of every record, as the table has none.  Returns the
    manifest: ``temporary, file, shard, part, records, size``.
    """
    bounds = shards.range_bounds(pages, "page_id", pages_per_shard)
    rows = pages.select("page_id", "url", "html", F.lit(None).cast("string").alias("digest"),
                        F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("is_page"))
    # The word of which page to revisit travels ahead of the page itself.
    notes = _revisits(pages, least_bytes).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
        "digest", "refers_to", F.lit(0).alias("is_page"))
    dealt = shards.in_ranges(rows.unionByName(notes), "page_id", bounds, "is_page", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = shards.open_folder(folder)
        out, now, done, known, part = None, {}, [], {}, 0
        for b in batches:
            for row in (r for at in range(0, b.num_rows, 256) for r in b.slice(at, 256).to_pylist()):
                if not row["is_page"]:
                    known[row["page_id"], row["digest"]] = row["refers_to"]
                    continue
                if out is None:
                    final = f"pages-{row['shard']:06d}-{part:04d}.warc.gz"
                    now = {"temporary": shards.temporary_name(final), "file": final,
                           "shard": row["shard"], "part": part, "records": 0, "size": 0}
                    store.create_dir(f"{top}/_temporary", recursive=True)
                    out = store.open_output_stream(f"{top}/{now['temporary']}", compression=None)
                payload = (row["html"] or "").encode()
                sha = hashlib.sha1(payload)
                refers_to = known.pop((row["page_id"], sha.hexdigest()), None) if known else None
                if known and row["page_id"] not in {k[0] for k in known}:
                    known.clear()
                squeeze = zlib.compressobj(level, wbits=31)
                data = squeeze.compress(record(
                    row["page_id"], row["url"], payload, base64.b32encode(sha.digest()).decode(),
                    refers_to, date)) + squeeze.flush()
                out.write(data)
                now["records"] += 1
                now["size"] += len(data)
                if now["size"] >= file_bytes:
                    out.close()
                    done.append(now)
                    out, part = None, part + 1
        if out:
            out.close()
            done.append(now)
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return shards.commit(spark, folder, dealt.mapInArrow(
        write, "temporary string, file string, shard long, part long, records long, size long"))


def parse_record(data: bytes) -> dict:
    """The page columns, type and payload of one record; a payload that doesn't fit its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't have its digest")
    return {"page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": None if "Page-URL-Missing" in fields else fields["WARC-Target-URI"],
            "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": int(fields["Refers-To-Page-ID"]) if revisit else None}


def records_of(f) -> Iterator[bytes]:
    """The records of an open archive, each a gzip member of its own."""
    left, member, got = b"", zlib.decompressobj(wbits=31), []
    while data := left or f.read(_CHUNK):
        got.append(member.decompress(data))
        left = member.unused_data
        if member.eof:
            yield b"".join(got)
            member, got = zlib.decompressobj(wbits=31), []
        else:
            left = b""
    if any(got):
        raise ValueError("the archive ends inside a record")


def read_archives(files: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records of the archives in a manifest.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``,
    and with ``payloads`` also ``url`` and ``payload`` (null for a revisit).
    """
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string,"
              " refers_to long" + ", url string, payload binary" * payloads)
    names = [c.split()[0] for c in schema.split(",")]

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        store, top = shards.open_folder(folder)
        types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(),
                 "payload": pa.binary()}
        kind = pa.schema([(n, types.get(n, pa.string())) for n in names])
        with store.open_input_stream(f"{top}/{row['file']}", compression=None) as f:
            held = []
            for data in records_of(f):
                found = parse_record(data)
                held.append({n: found[n] for n in names})
                if len(held) >= (64 if payloads else 4096):
                    yield pa.RecordBatch.from_pylist(held, kind)
                    held = []
            if held:
                yield pa.RecordBatch.from_pylist(held, kind)

    return shards.read_files(files, ["file"], read, schema)
