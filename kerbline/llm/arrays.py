"""NumPy and Arrow idioms for the work inside tasks."""

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Text is worked on in slices of about this size, which bounds a task's scratch arrays.
SLICE_BYTES = 2 * 2**20
# M_TRIM_THRESHOLD and M_MMAP_THRESHOLD of mallopt(3), in bytes.
_ALLOCATOR_OPTIONS = {-1: 64 * 2**20, -3: 32 * 2**20}


def with_tuned_allocator(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's batches, with the worker's memory management set up for large arrays.

    By default each large array is mapped anew from the kernel, and in a virtual machine the page
    faults cost several times the arithmetic; so the C allocator keeps what is freed, but only
    until the batches end, since an executor has idle workers too. And the garbage collection
    after every task needn't visit the libraries that are loaded by now.
    """
    in_task = TaskContext.get() is not None
    allocator = ctypes.CDLL(None) if in_task and sys.platform == "linux" else None
    is_tunable = hasattr(allocator, "mallopt") and hasattr(allocator, "malloc_trim")
    if in_task and not gc.get_freeze_count():
        gc.freeze()
    if is_tunable:
        for option, value in _ALLOCATOR_OPTIONS.items():
            allocator.mallopt(option, value)
        pa.set_memory_pool(pa.system_memory_pool())
    yield from batches
    if is_tunable:
        allocator.malloc_trim(0)


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges whose sizes add up to at most `limit` plus the size of their last item."""
    cuts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return pairwise([*cuts.tolist(), len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit=SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their column `text`, which holds no nulls."""
    for batch in with_tuned_allocator(batches):
        for start, end in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def iter_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The runs of equal integer keys in sorted batches, one table each."""
    held, held_key = [], None
    for batch in with_tuned_allocator(batches):
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(batch)]
        ):
            key = [column[start] for column in columns]
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = key
    if held:
        yield pa.Table.from_batches(held)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each text."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def array_from_offsets(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The strings or binaries between successive byte offsets, without copying."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of ranges laid end to end, the number of its range."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for large integers much faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def sort_order(columns: Sequence[np.ndarray]) -> np.ndarray:
    """The stable order of rows by columns of non-negative integers, the first column first.

    A radix sort whose digits are as wide as fits into one word beside the row number. Each pass
    is a plain sort of words, which makes it many times faster than `np.lexsort`.
    """
    rows = np.arange(len(columns[0]))
    row_bits = max(len(rows) - 1, 1).bit_length()
    digits, filled = [np.zeros_like(rows)], row_bits
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        taken = 0
        while taken < width:
            if filled == 63:
                digits = [*digits, np.zeros_like(rows)]
                filled = row_bits
            bits = min(width - taken, 63 - filled)
            part = column if bits == width else column >> taken & (1 << bits) - 1
            digits[-1] |= np.left_shift(part, filled, dtype=np.int64)
            taken, filled = taken + bits, filled + bits
    order = rows
    for digit in digits:
        words = (digit if order is rows else digit[order]) | rows
        words.sort()
        words &= (1 << row_bits) - 1
        order = words if order is rows else order[words]
    return order


def find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in the sorted array `known`, or `len(known)` if it isn't there."""
    places = np.searchsorted(known, values)
    if len(known):
        places[known.take(places, mode="clip") != values] = len(known)
    return places


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` bytes at every position that has as many left."""
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    in_cache = max(2**14, 4 * width)
    for start in range(0, len(hashes), in_cache):
        part = data[start : start + in_cache + width - 1].astype(np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            if covered < 8:
                head = part[:-step] << 8 * covered
            else:
                head = part[:-step] ^ part[:-step] >> 31
                head *= 0xBF58476D1CE4E5B9 * (2 * covered + 1) % 2**64
                head ^= head >> 29
            head += part[step:]
            part, covered = head, covered + step
        hashes[start : start + in_cache] = part * 0x94D049BB133111EB
    return hashes
