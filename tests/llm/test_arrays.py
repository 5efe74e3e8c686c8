"""The array and packet helpers that tasks use."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.arrays import iter_groups, sort_order, window_hashes
from kerbline.llm.packets import deal, gather, pack, unpack

NON_NEGATIVE_INTS = st.integers(0, 3) | st.integers(0, 2**63 - 1)
SIGNED_INTS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(NON_NEGATIVE_INTS, NON_NEGATIVE_INTS, NON_NEGATIVE_INTS)))
def test_sort_order_is_that_of_a_stable_sort(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    assert sort_order(columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 3), SIGNED_INTS, NON_NEGATIVE_INTS), min_size=1
        ),
        min_size=1,
    )
)
def test_packets_bring_every_record_to_its_target(senders):
    dealt = []
    for sender, records in enumerate(senders):
        targets, *columns = np.array(records, np.int64).T
        dealt.append(deal(sender, targets, columns))
    packets = pa.Table.from_batches(dealt).sort_by("target").to_batches(max_chunksize=2)
    for group in iter_groups(packets, "target"):
        target, (origins, columns) = group["target"][0].as_py(), gather(group)
        expected = [
            (n, a, b) for n, own in enumerate(senders) for t, a, b in own if t == target
        ]
        assert list(zip(origins, *columns)) == expected


def test_records_that_lie_together_are_dealt_without_sorting():
    packets = deal(0, np.array([2**40, 2**40, 7, 9, 9]), [np.arange(5)])
    assert packets["target"].to_pylist() == [2**40, 7, 9]
    assert gather(pa.table(packets))[1][0].tolist() == [0, 1, 2, 3, 4]


def test_a_target_whose_records_lie_apart_gets_one_packet():
    for far in (2**16 - 1, 2**16 + 7):
        packets = deal(0, np.array([far, 7, far]), [np.array([9, 1, 2], np.uint8)])
        assert packets["target"].to_pylist() == [7, far]
        assert gather(pa.table(packets))[1][0].tolist() == [1, 9, 2]


def test_narrow_columns_keep_their_values_and_can_be_packed_again():
    values = [0, 255, 256, 2**16 - 1, 2**16, 2**32 - 1, 2**32, -1]
    packet = pack([np.array([value, 0]) for value in values])
    columns = unpack(packet, narrow=True)
    assert [column.tolist() for column in columns] == [[value, 0] for value in values]
    assert [column.itemsize for column in columns] == [1, 1, 2, 2, 4, 4, 8, 8]
    assert pack(columns) == packet
    assert all(column.dtype == np.int64 for column in unpack(packet))


def test_window_hashes_are_equal_exactly_for_equal_windows():
    data = (
        np.random.default_rng(0)
        .choice([0, 255], 60_000, p=[0.98, 0.02])
        .astype(np.uint8)
    )
    for width in (1, 3, 7, 8, 9, 125, 200):
        windows = [
            data[at : at + width].tobytes() for at in range(len(data) - width + 1)
        ]
        hashes = window_hashes(data, width).tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )
