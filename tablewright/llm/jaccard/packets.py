"""Shuffle large volumes of (document, value) pairs as compressed packets, one Spark row each.

With one row per pair, the shingle data would be several times the size of the text. Packets only
save space when they hold enough pairs, so a batch is never split more than ``FAN_OUT`` ways. If
there are more buckets than that, pairs are routed to their bucket over several shuffle hops.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from tablewright.llm.batches import map_arrow_slices, run_lengths
from tablewright.llm.grouping import shuffle_partitions

FAN_OUT = 8192
PACKETS = "bucket long, packet binary"


class PacketRouter:
    """Routes each pair to the bucket in ``[0, buckets)`` assigned by ``partitioner``."""

    def __init__(
        self, buckets: int, partitioner: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ):
        hops = max(math.ceil(math.log(buckets, FAN_OUT)), 1)
        fan_out = math.ceil(buckets ** (1 / hops))
        self._buckets = buckets
        self._bucket_of = partitioner
        self._spans = [fan_out**hop for hop in reversed(range(hops))]

    def pack(
        self, doc_ids: np.ndarray, values: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Encode pairs as ``PACKETS`` rows. Delta-encoded ids and byte planes aid compression."""
        buckets = self._bucket_of(doc_ids, values) // self._spans[hop]
        order = pc.sort_indices(buckets).to_numpy()
        starts, counts = run_lengths(buckets[order])
        compressor = zstandard.ZstdCompressor(level=1)
        packets = []
        for start, count in zip(starts, counts):
            rows = order[start : start + count]
            pairs = np.column_stack([np.diff(doc_ids[rows], prepend=0), values[rows]])
            packets.append(compressor.compress(pairs.view(np.uint8).T.tobytes()))
        columns = {
            "bucket": buckets[order[starts]],
            "packet": pa.array(packets, pa.binary()),
        }
        return pa.record_batch(columns)

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle packets through any remaining hops and group them by final bucket."""
        partitions = shuffle_partitions(packets.sparkSession)
        for hop, span in enumerate(self._spans[:-1], start=1):
            # A retried task may reorder its pairs, so the salt must not depend on packet contents.
            salt = spark_partition_id() % math.ceil(partitions * span / self._buckets)
            salted = packets.withColumn("salt", salt)
            shuffled = salted.repartition("bucket", "salt").sortWithinPartitions(
                "bucket"
            )
            packets = map_arrow_slices(
                shuffled, partial(self._repack, hop=hop), PACKETS
            )
        return packets.groupBy("bucket")

    def _repack(
        self, batches: Iterator[pa.RecordBatch], hop: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield self.pack(*unpack_packets(batch), hop)


def unpack_packets(packets: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((0, 2), np.int64)]
    for packet in packets["packet"].to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            16, -1
        )
        pairs = byte_planes.T.copy().view(np.int64)
        pairs[:, 0] = np.cumsum(pairs[:, 0])
        parts.append(pairs)
    doc_ids, values = np.concatenate(parts).T.copy()
    return doc_ids, values
