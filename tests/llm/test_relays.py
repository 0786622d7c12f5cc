import numpy as np
import pyarrow as pa
import pytest

from runlens.llm.relays import RequestHandler, RelayLevel, compute_responses


def test_hot_key_requests_are_merged_before_final_bucket(spark):
    num_senders, fan_in = 200, 16

    def encode_counts(counts):
        return counts.astype(np.int64).view(np.uint8).reshape(-1, 8)

    def merge_requests(requests):
        routes, inverse = np.unique(requests[0], return_inverse=True)
        assert len(inverse) <= fan_in
        totals = np.bincount(inverse, requests[1].view(np.int64).ravel())
        return (routes, encode_counts(totals)), lambda responses: responses[inverse]

    def sum_counts(rows):
        assert len(rows) <= fan_in
        return np.full(len(rows), rows.view(np.int64).sum())

    level = RelayLevel(num_senders, final_buckets=64, fan_in=fan_in)
    request = np.array([3 << 62], np.uint64), encode_counts(np.ones(1))
    messages = pa.Table.from_batches(
        level.messages(n, n, request) for n in range(num_senders)
    )
    responses_df = compute_responses(
        spark.createDataFrame(messages),
        RequestHandler(8, merge_requests, sum_counts, np.int64),
        level,
    )
    actual = {
        row.sender: np.frombuffer(row.body, np.int64).tolist()
        for row in responses_df.collect()
    }
    assert actual == {sender: [num_senders] for sender in range(num_senders)}


def test_messages_per_sender_are_bounded_for_large_corpus():
    level = RelayLevel(senders=50_000_000, final_buckets=12_500_000, fan_in=16384)
    routes = np.sort(np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64))
    rows = np.zeros((len(routes), 8), np.uint8)
    assert len(level.messages(0, 0, (routes, rows))) <= 4096
    assert len(level.messages(0, 0, (routes[:0], rows[:0]))) == 0


def test_rejects_fan_in_below_two():
    with pytest.raises(ValueError, match="two senders"):
        RelayLevel(senders=10, final_buckets=1, fan_in=1)
