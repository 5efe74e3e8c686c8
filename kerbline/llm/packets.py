"""Compact serialisation for shuffling integer records that are smaller than Spark's row overhead.

A packet holds all records from one sender to one target. Records are stored as byte planes, with
all-zero planes omitted, so small values take little space.

With thousands of senders and targets, each packet would hold only a few records. In that case they
are shuffled in two hops through a `RelayGrid`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import distinct, sizes_to_offsets, run_start_mask, sort_order
from kerbline.llm.frames import apply_per_target, task_count

PACKET_SCHEMA = "target long, sender long, packet binary"
# The header is a bitmap of the byte planes present, which limits a packet to eight columns.
_HEADER_BYTES = 8
# Sentinel sender for relayed packets, which store each record's original sender in the last column.
_RELAY_FLAG = 2**62
# The narrowest dtype for a column, indexed by its highest byte plane.
_NARROW_TYPES = ("<u1", "<u2", "<u4", "<u4", "<i8", "<i8", "<i8", "<i8")


@dataclass(frozen=True)
class RelayGrid:
    """A `side` by `side` grid of relays. With a side of 1, packets go directly to their targets.

    Each sender maps to a row and each target to a column, so fan-out and fan-in are about `side`.
    """

    side: int = 1

    @classmethod
    def between(cls, n_targets: int, max_fan_out: int) -> Self:
        """Create about one relay per target if `n_targets` exceeds `max_fan_out`, else send directly."""
        return cls(isqrt(n_targets) + 1 if n_targets > max_fan_out else 1)

    def deal(
        self, sender: int, targets: np.ndarray, columns: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records like the module-level `deal`, for routing through `forwarded`."""
        if self.side == 1:
            return deal(sender, targets, columns)
        relays = sender % self.side * self.side + targets % self.side
        return deal(sender, relays, [*columns, targets])

    def forwarded(self, packets: DataFrame) -> DataFrame:
        """Readdress packets to their final targets, preserving each sender's record order."""
        if self.side == 1:
            return packets

        def forward(incoming: pa.Table):
            senders, (*columns, targets) = gather(incoming)
            yield deal(_RELAY_FLAG, targets, [*columns, senders])

        return apply_per_target(
            packets, task_count(packets, self.side**2), forward, PACKET_SCHEMA
        )


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialise all records into a single packet."""
    return _pack_runs(columns, [0, len(columns[0])])[0]


def unpack(packet: bytes, narrow: bool = False) -> list[np.ndarray]:
    """Deserialise a packet created by `pack` into columns of signed 64-bit integers.

    With `narrow`, a column that fits a smaller unsigned dtype is returned in that dtype.
    """
    return _unpack_all([packet], narrow)[0]


def deal(
    sender: int, targets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition records into one `PACKET_SCHEMA` row per target, preserving their order.

    The first column is delta-encoded, so it should be the one in ascending order.
    """
    if not _is_grouped(targets):
        # NumPy uses radix sort for 16-bit keys.
        fits_uint16 = targets.max() < 2**16
        order = (
            targets.astype(np.uint16).argsort(kind="stable")
            if fits_uint16
            else sort_order([targets])
        )
        targets, columns = targets.take(order), [
            column.take(order) for column in columns
        ]
    starts = np.flatnonzero(run_start_mask(targets))
    first_column = columns[0].astype(np.int64, copy=False)
    deltas = np.empty_like(first_column)
    np.subtract(first_column[1:], first_column[:-1], out=deltas[1:])
    deltas[starts] = first_column[starts]
    packets = _pack_runs([deltas, *columns[1:]], [*starts.tolist(), len(targets)])
    return pa.record_batch(
        {
            "target": pa.array(targets[starts], pa.int64()),
            "sender": np.full(len(starts), sender, np.int64),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def gather(
    packets: pa.Table, narrow: bool = False
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode rows created by `deal` and return the sender and columns of every record.

    `narrow` works as in `unpack`, and applies to all columns except the first.
    """
    (deltas, *other_columns), offsets = _unpack_all(
        packets["packet"].to_pylist(), narrow
    )
    first_column = deltas.astype(np.int64, copy=False)
    sizes = np.diff(offsets)
    # Subtract the previous packet's total so that the cumulative sum restarts at each packet.
    first_column[offsets[1:-1]] -= np.add.reduceat(first_column, offsets[:-1])[:-1]
    np.cumsum(first_column, out=first_column)
    if packets["sender"][0].as_py() == _RELAY_FLAG:
        return other_columns[-1].astype(np.int64, copy=False), [
            first_column,
            *other_columns[:-1],
        ]
    return np.repeat(packets["sender"].to_numpy(), sizes), [
        first_column,
        *other_columns,
    ]


def _is_grouped(targets: np.ndarray) -> bool:
    """Return whether each target's records are contiguous, as with responses in request order."""
    is_run_start = run_start_mask(targets)
    n_runs = np.count_nonzero(is_run_start)
    return (
        n_runs - 1 <= targets.max(initial=0)
        and len(distinct(targets[is_run_start])) == n_runs
    )


def _pack_runs(columns: Sequence[np.ndarray], offsets: list[int]) -> list[bytes]:
    plane_mask = np.zeros((_HEADER_BYTES, 8), bool)
    planes = []
    for column_index, column in enumerate(columns):
        itemsize = column.itemsize if column.dtype.kind in "bu" else 8
        words = np.ascontiguousarray(column, _NARROW_TYPES[itemsize - 1])
        plane_mask[column_index, :itemsize] = np.bitwise_or.reduce(
            words, keepdims=True
        ).view(np.uint8)
        plane_mask[column_index, 0] = True
        planes += [
            words.view(np.uint8)[byte::itemsize]
            for byte in np.flatnonzero(plane_mask[column_index])
        ]
    header = np.packbits(plane_mask).tobytes()
    stacked = np.stack(planes)
    # Copy first, because `tobytes` reads a non-contiguous slice one byte at a time.
    return [
        header + stacked[:, start:end].copy().tobytes()
        for start, end in pairwise(offsets)
    ]


def _unpack_all(
    packets: list[bytes], narrow: bool
) -> tuple[list[np.ndarray], np.ndarray]:
    plane_ids_by_header = {
        header: np.flatnonzero(np.unpackbits(np.frombuffer(header, np.uint8)))
        for header in {packet[:_HEADER_BYTES] for packet in packets}
    }
    all_plane_ids = np.unique(np.concatenate(list(plane_ids_by_header.values())))
    rows_by_header = {
        header: (
            slice(None)
            if len(plane_ids) == len(all_plane_ids)
            else np.searchsorted(all_plane_ids, plane_ids)
        )
        for header, plane_ids in plane_ids_by_header.items()
    }
    offsets = sizes_to_offsets(
        [
            (len(packet) - _HEADER_BYTES)
            // len(plane_ids_by_header[packet[:_HEADER_BYTES]])
            for packet in packets
        ]
    )
    planes = np.zeros((len(all_plane_ids), offsets[-1]), np.uint8)
    for packet, (start, end) in zip(packets, pairwise(offsets.tolist())):
        header = packet[:_HEADER_BYTES]
        shape = len(plane_ids_by_header[header]), end - start
        planes[rows_by_header[header], start:end] = np.ndarray(
            shape, np.uint8, packet, _HEADER_BYTES
        )
    max_byte_by_column = dict(
        divmod(plane_id, 8) for plane_id in all_plane_ids.tolist()
    )
    columns = [
        np.zeros(offsets[-1], _NARROW_TYPES[byte])
        for byte in max_byte_by_column.values()
    ]
    for plane, plane_id in zip(planes, all_plane_ids):
        column = columns[plane_id // 8]
        column.view(np.uint8)[plane_id % 8 :: column.itemsize] = plane
    return (
        columns if narrow else [column.astype("<i8", copy=False) for column in columns]
    ), offsets
