"""Token ids in compressed plane files.

A file holds the ids of some documents in ascending id order, cut into blocks
of a fixed number of ids.  Each block is transposed: the first plane has byte 0
(or bit 0) of every id, the next one byte 1, and so on.  High planes are nearly
constant and low ones evenly spread, so each compresses better alone than the
ids do together.  An index at the end of the file says where each block and
each document starts, so a reader can fetch any range of ids by its blocks.

Layout: the planes of each block, each a zstandard frame; the index as
zstandard-compressed Arrow IPC (one record batch of blocks, one of documents,
each with its length); the lengths of the two parts of the index and
``TOKPLANE`` (8 bytes each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm import shards, token_ids

MAGIC = b"TOKPLANE"
BLOCK_IDS = 1 << 17
#: Documents in a file, about.
DOCUMENTS_PER_FILE = 20_000
_FRAMES = pa.schema([("at", pa.int64()), ("planes", pa.list_(pa.int32()))])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def to_planes(ids: np.ndarray, kind: str = "byte") -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids."""
    if kind == "byte":
        return [p.tobytes() for p in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return [np.packbits((ids >> bit & 1).astype(np.uint8)).tobytes() for bit in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of ``to_planes``; the number of planes tells their kind."""
    if len(planes) == 4:
        return np.stack([np.frombuffer(p, np.uint8) for p in planes], 1).reshape(-1).view("<u4")
    out = np.zeros(n, dtype="<u4")
    for bit, p in enumerate(planes):
        out |= np.unpackbits(np.frombuffer(p, np.uint8), count=n).astype("<u4") << np.uint32(bit)
    return out


class PlaneFile:
    """Writes documents to one open file, a block at a time."""

    def __init__(self, out, block_ids: int, kind: str):
        self.out, self.block_ids, self.kind = out, block_ids, kind
        self.squeeze = zstandard.ZstdCompressor(level=3)
        self.held, self.n_held, self.at = [], 0, 0
        self.frames, self.documents = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // 4))
        self.held.append(ids)
        self.n_held += len(ids) // 4
        if self.n_held >= self.block_ids:
            self._write_blocks(self.block_ids)

    def _write_blocks(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.held), dtype="<u4")
        whole = len(ids) - len(ids) % least
        for lo in range(0, whole, self.block_ids):
            frames = [self.squeeze.compress(p)
                      for p in to_planes(ids[lo:lo + self.block_ids], self.kind)]
            self.frames.append((self.at, [len(f) for f in frames]))
            self.out.write(b"".join(frames))
            self.at += sum(map(len, frames))
        self.held, self.n_held = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> None:
        if self.n_held:
            self._write_blocks(1)
        index = [self.squeeze.compress(pa.record_batch(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[], []],
                                                 schema, strict=True)], schema=schema
        ).serialize().to_pybytes()) for rows, schema in (
            (self.frames, _FRAMES), (self.documents, _DOCUMENTS))]
        self.out.write(b"".join([*index, *(len(i).to_bytes(8, "little") for i in index), MAGIC]))
        self.out.close()


def read_index(f, size: int) -> tuple[list[dict], pa.RecordBatch]:
    """The blocks and the documents of an open file of ``size`` bytes."""
    f.seek(size - 24)
    end = f.read(24)
    if end[16:] != MAGIC:
        raise ValueError("not a token plane file, or one that was cut off")
    lengths = [int.from_bytes(end[i:i + 8], "little") for i in (0, 8)]
    f.seek(size - 24 - sum(lengths))
    blocks, documents = (pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.ZstdDecompressor().decompress(f.read(n))), schema)
        for n, schema in zip(lengths, (_FRAMES, _DOCUMENTS), strict=True))
    return blocks.to_pylist(), documents


def read_ids(f, blocks: list[dict], block_ids: int, total: int) -> Iterator[np.ndarray]:
    """The ids of each block in turn."""
    unpack = zstandard.ZstdDecompressor()
    for i, b in enumerate(blocks):
        f.seek(b["at"])
        planes = [unpack.decompress(f.read(n)) for n in b["planes"]]
        yield from_planes(planes, min(block_ids, total - i * block_ids))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str,
                      end_id: int = 2, block_ids: int = BLOCK_IDS, kind: str = "byte",
                      documents_per_file: int = DOCUMENTS_PER_FILE) -> DataFrame:
    """Encode the texts of ``docs`` and write them below ``folder`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with the same ``doc_id`` are all written, in text order; null ids come
    first.  An empty table gives no files.  Returns the manifest: ``temporary``,
    ``file``, ``shard``, ``n_documents``, ``n_tokens``, ``block_ids``, ``size``.
    """
    name = token_ids.ship(spark, tokenizer_path)
    bounds = shards.range_bounds(docs, "doc_id", documents_per_file)
    dealt = shards.in_ranges(docs.select("doc_id", "text"), "doc_id", bounds, "text")
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = shards.open_folder(folder)
        encode, out, now = token_ids.encoder(name), None, {}
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                if out is None:
                    shard = part.column(2)[0].as_py()
                    final = f"tokens-{shard:06d}.planes"
                    now = {"temporary": shards.temporary_name(final), "file": final, "shard": shard}
                    store.create_dir(f"{top}/_temporary", recursive=True)
                    out = PlaneFile(store.open_output_stream(f"{top}/{now['temporary']}"),
                                    block_ids, kind)
                for doc_id, ids in zip(part.column(0).to_pylist(),
                                       encode.encode(part.column(1).to_pylist()), strict=True):
                    out.add(doc_id, ids + end)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([now | {
                "n_documents": len(out.documents), "n_tokens": sum(n for _, n in out.documents),
                "block_ids": block_ids,
                "size": store.get_file_info(f"{top}/{now['temporary']}").size}])

    # A partition holds one shard, so a task writes one file.
    written = dealt.mapInArrow(write, "temporary string, file string, shard long, n_documents long,"
                                      " n_tokens long, block_ids long, size long")
    return shards.commit(spark, folder, written)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files in a manifest, read from the files themselves.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        store, top = shards.open_folder(folder)
        with store.open_input_file(f"{top}/{row['file']}") as f:
            blocks, documents = read_index(f, row["size"])
            ends = np.cumsum(documents.column(1).to_numpy())
            crcs, at, place = np.zeros(len(ends), dtype=np.int64), 0, 0
            for ids in read_ids(f, blocks, row["block_ids"], row["n_tokens"]):
                data = memoryview(np.ascontiguousarray(ids)).cast("B")
                lo, hi = place, place + len(ids)
                stop = int(np.searchsorted(ends, hi, side="right"))
                for doc, (a, b) in enumerate(pairwise([lo, *ends[at:stop].tolist(), hi]), at):
                    if b > a:
                        crcs[doc] = zlib.crc32(data[(a - lo) * 4:(b - lo) * 4], int(crcs[doc]))
                at, place = stop, hi
        n = documents.column(1)
        yield pa.RecordBatch.from_arrays(
            [documents.column(0), pa.array(row["base"] + ends - n.to_numpy()), n, pa.array(crcs)],
            ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.read_files(placed, ["file", "size", "block_ids", "n_tokens", "base"], read,
                             "doc_id long, start long, n_tokens long, ids_crc32 long")
