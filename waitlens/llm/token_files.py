"""Token files: documents' token ids in id order, in patched frame-of-reference blocks.

A token file is a Parquet table of segments.  A segment holds whole documents and
packs their ids, 512 to a block: each block stores its smallest id, the offsets
from it at a width that fits nine of ten of them, and a list of exceptions with
the upper bits of the rest.  ``block_index`` says where each block starts, so a
reader can unpack any block alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.common import gather_ranges, map_batches, stored, text_slices
from waitlens.llm.subwords import SubwordEncoder

BLOCK = 512
#: Share of a block's offsets that its packed width must hold.
PACKED_SHARE = 0.9
#: Ids after which a segment is closed; a longer document has a segment of its own.
SEGMENT_IDS = 1 << 20
#: Where a block starts in the packed bytes, its smallest id, bit width and number of exceptions.
INDEX = np.dtype([("start", "<u4"), ("base", "<u4"), ("width", "u1"), ("exceptions", "<u2")])

SEGMENTS = ("shard int, segment int, shard_start long, doc_ids array<long>, doc_sizes array<long>, n_ids long, "
            "block_index binary, packed binary")


@lru_cache(maxsize=2)
def encoder(path: str, drops_space: bool) -> SubwordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return SubwordEncoder(path, drops_space)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, bytes]:
    """The block index and packed bytes of a sequence of ids below 2**32."""
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.full(n_blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[:len(ids)] = ids
    blocks = padded.reshape(n_blocks, BLOCK)
    index = np.zeros(n_blocks, INDEX)
    index["base"] = blocks.min(axis=1, initial=2**32 - 1)
    offsets = blocks - index["base"][:, None]
    typical = np.partition(offsets, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    over = (offsets.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    rows, places = np.nonzero(over)
    exceptions = np.bincount(rows, minlength=n_blocks)
    sizes = width * BLOCK // 8 + exceptions * 6
    index["start"], index["width"], index["exceptions"] = np.cumsum(sizes) - sizes, width, exceptions
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for bits in np.unique(width[width > 0]):
        own = np.flatnonzero(width == bits)
        flags = np.unpackbits(offsets[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2,
                              count=int(bits), bitorder="little")
        data = np.packbits(flags.reshape(len(own), -1), axis=1, bitorder="little")
        packed[index["start"][own][:, None] + np.arange(data.shape[1])] = data
    lists = index["start"] + width * BLOCK // 8
    packed[gather_ranges(lists, exceptions * 2)] = places.astype("<u2").view(np.uint8)
    packed[gather_ranges(lists + exceptions * 2, exceptions * 4)] = over[rows, places].astype("<u4").view(np.uint8)
    return index.tobytes(), packed.tobytes()


def unpack_blocks(block_index: bytes, packed: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack_blocks`` packed."""
    index, data = np.frombuffer(block_index, INDEX), np.frombuffer(packed, np.uint8)
    width, start = index["width"].astype(np.int64), index["start"].astype(np.int64)
    exceptions = index["exceptions"].astype(np.int64)
    blocks = np.zeros((len(index), BLOCK), np.uint32)
    for bits in np.unique(width[width > 0]):
        own, size = np.flatnonzero(width == bits), int(bits) * BLOCK // 8
        flags = np.unpackbits(data[start[own][:, None] + np.arange(size)], axis=1, bitorder="little")
        whole = 2 if bits <= 16 else 4
        wide = np.zeros((len(own), BLOCK, whole * 8), np.uint8)
        wide[:, :, :bits] = flags.reshape(len(own), BLOCK, bits)
        blocks[own] = np.packbits(wide, axis=2, bitorder="little").view(f"<u{whole}")[:, :, 0]
    lists = start + width * BLOCK // 8
    rows = np.repeat(np.arange(len(index)), exceptions)
    places = data[gather_ranges(lists, exceptions * 2)].view("<u2")
    over = data[gather_ranges(lists + exceptions * 2, exceptions * 4)].view("<u4")
    blocks[rows, places] |= (over.astype(np.uint64) << width[rows].astype(np.uint64)).astype(np.uint32)
    return (blocks + index["base"][:, None]).reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, doc_id: Column, text: Column, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document, append ``end_id``, and write segments in ascending id order.

    A null text counts as empty and has only the end id; rows that share an id
    follow one another in text order, and null ids come first.
    """
    ordered = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, position = TaskContext.get().partitionId(), 0, 0
        for batch in text_slices(batches):
            ids, sizes = encoder(tokenizer, False).encode(batch.column("text"))
            sizes = sizes + 1
            ends = np.cumsum(sizes)
            closed, inside = np.full(int(ends[-1]), end_id, np.uint32), np.ones(int(ends[-1]), bool)
            inside[ends - 1] = False
            closed[inside] = ids
            del ids, inside
            first = 0
            while first < len(sizes):
                begin = int(ends[first] - sizes[first])
                last = max(first + 1, int(np.searchsorted(ends, begin + SEGMENT_IDS, side="right")))
                n_ids = int(ends[last - 1]) - begin
                index, packed = pack_blocks(closed[begin:begin + n_ids])
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "segment": segment, "shard_start": position,
                    "doc_ids": batch.column("doc_id")[first:last].to_pylist(), "doc_sizes": sizes[first:last].tolist(),
                    "n_ids": n_ids, "block_index": index, "packed": packed}], schema=SEGMENT_SCHEMA)
                segment, position, first = segment + 1, position + n_ids, last

    return stored(map_batches(ordered, pack, SEGMENTS), "token-files")


SEGMENT_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("block_index", pa.binary()), ("packed", pa.binary())])


def read_token_files(segments: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the whole table) and its ids as bytes.

    ``tokens`` holds unsigned 32-bit little-endian ids.
    """
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task, so the window and the broadcast stay small at any input size.
    starts = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = unpack_blocks(one["block_index"].as_py(), one["packed"].as_py(), one["n_ids"].as_py())
                sizes = one["doc_sizes"].values.to_numpy()
                bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(one["shard"], len(sizes)), one["doc_ids"].values,
                     pa.array(one["shard_start"].as_py() + bounds[:-1]), tokens],
                    names=["shard", "doc_id", "shard_start", "tokens"])

    rows = map_batches(segments, unpack, "shard int, doc_id long, shard_start long, tokens binary")
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "tokens")
