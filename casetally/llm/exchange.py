"""Batched shuffle for billions of small items, such as shingles, without a Spark row per item.

Each task packs all its items for a bucket into one compressed row, called a packet. Spark shuffles
the packets, and each bucket is then unpacked and processed independently. Buckets stay small
because the bucket count scales with the corpus size, and because hot keys that would cause skew
are detected up front, so that the operator can spread them across buckets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from casetally.llm.arrays import mix64, run_offsets
from casetally.llm.tasks import map_slices
from casetally.sources.workspace import cached

PACKET_SCHEMA = "bucket INT, packet BINARY"

# Bytes of text a task processes before emitting packets. Larger values improve compression.
PACKING_BYTES = 1 << 22

MAX_HOT_KEYS = 1 << 20
_MIN_HOT_HITS = 8

# Offset from a packet's bucket to the item's destination bucket.
_ROUTING_FIELD = pa.field("_onward", pa.int32())


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle tuning settings. They do not affect results.

    Each bucket receives the items from about `bucket_bytes` of text, and a task splits its items
    into at most `fan_out` packets. One in `probe_one_in` documents is sampled to detect hot keys.
    """

    bucket_bytes: int = 1 << 23
    fan_out: int = 1 << 13
    probe_one_in: int = 256

    def count_buckets(self, docs: DataFrame) -> int:
        """Return a bucket count large enough for the text size and the shuffle partition count.

        The count is prime, so that even regularly spaced ids are distributed evenly.
        """
        total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        min_buckets = max(total_bytes // self.bucket_bytes, n_partitions, 2)
        return next(
            n
            for n in count(min_buckets)
            if all(n % d for d in range(2, math.isqrt(n) + 1))
        )

    def find_hot_keys(
        self,
        docs: DataFrame,
        key_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    ) -> "HotKeys":
        """Return up to `MAX_HOT_KEYS` of the most frequent keys in a sample of the documents.

        `key_fn` returns the 64-bit keys for a batch of documents, and the `doc_id` of each key.
        """

        def build_key_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, doc_ids = key_fn(batch)
            return pa.record_batch(
                {"key": keys.view(np.int64), "holder": hash_doc_ids(doc_ids)}
            )

        sampled_docs = docs.filter(pmod(xxhash64("doc_id"), self.probe_one_in) == 0)
        key_counts = (
            map_slices(sampled_docs, build_key_batch, "key BIGINT, holder BIGINT")
            .groupBy("key")
            .agg(F.count("*").alias("hits"), F.min("holder").alias("holder"))
            .filter(F.col("hits") >= _MIN_HOT_HITS)
        )
        with cached(key_counts):
            min_hits = _MIN_HOT_HITS
            while (
                hot_keys := key_counts.filter(F.col("hits") >= min_hits)
            ).count() > MAX_HOT_KEYS:
                min_hits *= 2
            return HotKeys(
                *(col.to_numpy() for col in hot_keys.toArrow().sort_by("key").columns)
            )


@dataclass(frozen=True)
class HotKeys:
    """Sorted hot keys, with each key's count and minimum hashed `doc_id` in the sample."""

    keys: np.ndarray
    hits: np.ndarray
    first_holders: np.ndarray


def hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids, so that taking the minimum selects a document without bias."""
    return mix64(doc_ids).view(np.int64)


class Exchange:
    """Shuffles items with a common schema to their destination buckets.

    If buckets far outnumber a task's items, each packet would hold a single item. In that case
    packets are routed to bucket ranges, and additional shuffle rounds narrow the range. With the
    defaults, one round handles 64 GB of text and two handle 500 TB.
    """

    def __init__(self, schema: pa.Schema, n_buckets: int, fan_out: int):
        self._schema = schema
        self._n_buckets = n_buckets
        n_rounds = math.ceil(math.log(n_buckets, fan_out))
        balanced_fan_out = math.ceil(n_buckets ** (1 / n_rounds))
        self._ranges = [
            balanced_fan_out**remaining for remaining in reversed(range(n_rounds))
        ]

    def pack(self, items: pa.RecordBatch, hashes: np.ndarray) -> pa.Table:
        """Pack items into `PACKET_SCHEMA` rows, routing each to bucket `hash % n_buckets`."""
        return self._pack(
            items, (hashes % self._n_buckets).astype(np.int32), self._ranges[0]
        )

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets and group them by destination bucket."""
        for range_size, next_range_size in pairwise(self._ranges):
            packets = self._forward(packets, range_size, next_range_size)
        return packets.groupBy("bucket")

    def unpack(self, packets: pa.Table) -> pa.RecordBatch:
        """Deserialise all items in one destination bucket."""
        return self._open(packets).select(self._schema.names)

    def _forward(
        self, packets: DataFrame, range_size: int, next_range_size: int
    ) -> DataFrame:
        """Reroute packets to narrower ranges, salting each range into bucket-sized groups."""

        def repack(group: pa.Table) -> pa.Table:
            items = self._open(group)
            buckets = items[_ROUTING_FIELD.name].to_numpy() + group["bucket"][0].as_py()
            return self._pack(
                items.select(self._schema.names), buckets, next_range_size
            )

        salted = packets.withColumn("lane", pmod(xxhash64("packet"), lit(range_size)))
        return salted.groupBy("bucket", "lane").applyInArrow(repack, PACKET_SCHEMA)

    def _pack(
        self, items: pa.RecordBatch, buckets: np.ndarray, range_size: int
    ) -> pa.Table:
        bucket_offsets = buckets % range_size
        sort_keys = np.sort(
            (buckets - bucket_offsets).astype(np.int64) << 32 | np.arange(len(items))
        )
        range_starts = (sort_keys >> 32).astype(np.int32)
        items = items.append_column(_ROUTING_FIELD, bucket_offsets).take(
            sort_keys & 0xFFFFFFFF
        )
        bounds = run_offsets(range_starts)
        compress = zstandard.ZstdCompressor(level=1).compress
        packets = [
            compress(items[start:end].serialize()) for start, end in pairwise(bounds)
        ]
        return pa.table(
            {
                "bucket": range_starts[bounds[:-1]],
                "packet": pa.array(packets, pa.binary()),
            }
        )

    def _open(self, packets: pa.Table) -> pa.RecordBatch:
        schema = self._schema.append(_ROUTING_FIELD)
        decompress = zstandard.ZstdDecompressor().decompress
        batches = [
            pa.ipc.read_record_batch(
                pa.py_buffer(decompress(packet.as_buffer())), schema
            )
            for packet in packets["packet"]
        ]
        return (
            pa.concat_batches(batches)
            if batches
            else pa.RecordBatch.from_pylist([], schema)
        )
