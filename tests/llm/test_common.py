import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.frames import literal_table
from flagfall.llm.common import tasks
from flagfall.llm.common.arrays import RollingHash
from flagfall.llm.common.components import connected_components
from flagfall.llm.common.groups import SaltedGroups
from flagfall.llm.common.packets import (
    ENTRIES_PER_BUCKET,
    BucketPartitioner,
    encode_packets,
    decode_locations,
)
from flagfall.llm.common.words import Words
from tests.compare import rows


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0é \n\x0b\xa0", max_size=40)
        | st.text("ab", min_size=7, max_size=26),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    actual = Words(pa.array(texts, pa.string()))
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_rolling_hash_depends_on_content_and_order_but_not_position():
    rolling_hash = RollingHash(np.array([5, 7, 9, 7, 5, 7], np.uint64))
    windows = rolling_hash.windows(2).tolist()
    assert windows[0] == windows[4] and len(set(windows)) == 4
    assert rolling_hash.between(np.array([3]), np.array([5])).tolist() == [windows[3]]
    assert len(rolling_hash.windows(7)) == len(rolling_hash.windows(8)) == 0


def test_packets_round_trip_extreme_values():
    locations = (
        np.array([2**63 - 1, -(2**63), 0, 5]),
        np.array([3, 2, 1, 0], np.int32),
    )
    packets = pa.table(encode_packets(np.array([1, 1, 0, 1], np.uint8), locations))
    assert packets["bucket"].to_pylist() == [0, 1]
    assert decode_locations(packets).tolist() == [
        [0, 2**63 - 1, -(2**63), 5],
        [1, 3, 2, 0],
    ]


@pytest.mark.parametrize("entries", [10**8, 10**11, 2 * 10**13])
def test_packets_batch_entries_efficiently_at_every_scale(spark, entries):
    hashes = np.random.default_rng(1).integers(0, 2**64, ENTRIES_PER_BUCKET, np.uint64)
    packets = BucketPartitioner.for_entries(spark, entries).send(
        hashes, np.divmod(np.arange(len(hashes)), 400), hashes
    )
    assert len(hashes) / len(packets) >= 128 and packets.nbytes / len(hashes) < 16


def test_oversized_item_gets_its_own_slice():
    assert list(tasks.slices_by_size(np.array([2, 2, 9, 1, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_broadcasting_oversized_model_raises(spark, monkeypatch):
    monkeypatch.setattr(tasks, "BROADCAST_BYTE_LIMIT", 1000)
    with pytest.raises(ValueError, match="too large"):
        tasks.share(spark, bytes(2000))


def test_salting_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS name")
    result_df = SaltedGroups(skewed_df, "name", spread_by="id").with_summary(
        "count(*) AS size", having="size > 1"
    )
    partition_counts = (
        result_df.selectExpr("size", "spark_partition_id() AS task")
        .groupBy("size", "task")
        .count()
        .collect()
    )
    assert {row.size for row in partition_counts} == {3000} and max(
        row["count"] for row in partition_counts
    ) < 600


def test_connected_components_of_shuffled_path_star_and_triangle(spark):
    path = random.Random(1).sample(range(10, 34), 24)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (-1, 2),
        (2, 3),
        (3, -1),
    ]
    edges_df = literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = (
        {2: -1, 3: -1}
        | dict.fromkeys(range(11, 34), 10)
        | dict.fromkeys([*range(51, 60), 99], 50)
    )
    assert rows(connected_components(edges_df)) == sorted(expected.items())
