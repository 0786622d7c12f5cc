"""Tree aggregation of requests sent from corpus blocks to hash buckets.

A request sent by every block would be a hot key and skew its bucket. Senders are therefore salted
into groups of about `fan_in`, each with its own buckets. With more than one group, those buckets
act as *relays*: they deduplicate requests, forward them to the next level, and route the responses
back. No task receives from more than about twice `fan_in` senders, regardless of corpus size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.arrays import to_binary_array, change_mask, flatten_bytes
from runlens.session import as_work_table

MESSAGE_SCHEMA = "sender long, receiver long, body binary"

_ROUTING_KEY_BYTES = 8

# A 64-bit routing key and a row of payload bytes for each request.
Requests = tuple[np.ndarray, np.ndarray]
# Deduplicated requests, and a function mapping their responses back to the original requests.
MergedRequests = tuple[Requests, Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class RequestHandler:
    """Defines a request type: its byte width, merge function and per-bucket response function."""

    width: int
    merge: Callable[[Requests], MergedRequests]
    answer: Callable[[np.ndarray], np.ndarray]
    answer_type: type


@dataclass(frozen=True)
class RelayLevel:
    """One level of the aggregation tree, routing requests from `senders` toward `final_buckets`."""

    senders: int
    final_buckets: int
    fan_in: int

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("A relay must merge at least two senders")

    @property
    def groups(self) -> int:
        return max(1, math.ceil(self.senders / self.fan_in))

    @property
    def buckets(self) -> int:
        """The number of routing key ranges per sender group."""
        return max(1, math.ceil(self.final_buckets / self.groups))

    def messages(self, sender: int, salt: int, requests: Requests) -> pa.RecordBatch:
        """Build one message per receiver. `requests` must be sorted by ascending routing key."""
        routing_keys, rows = requests
        if self.groups > 1:
            rows = np.hstack(
                [routing_keys.view(np.uint8).reshape(-1, _ROUTING_KEY_BYTES), rows]
            )
        bucket = (routing_keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(
            32
        )
        starts = np.flatnonzero(change_mask(bucket))
        return pa.record_batch(
            {
                "sender": np.full(len(starts), sender),
                "receiver": salt % self.groups * self.buckets
                + bucket[starts].astype(np.int64),
                "body": to_binary_array(
                    rows.ravel(), np.append(starts, len(rows)) * rows.shape[1]
                ),
            }
        )


def compute_responses(
    messages: DataFrame, handler: RequestHandler, level: RelayLevel
) -> DataFrame:
    """Return the messages sent to `level`, with each request replaced by its response."""
    parent_level = replace(level, senders=level.groups)

    def handle_requests(received: pa.Table) -> pa.Table:
        return _with_responses(
            received,
            handler.answer(_flatten_bodies(received)[0].reshape(-1, handler.width)),
        )

    def forward_requests(received: pa.Table) -> pa.Table:
        relay_id, (requests, _) = received["receiver"][0].as_py(), _merged(
            received, handler
        )
        return pa.table(
            parent_level.messages(relay_id, relay_id // level.buckets, requests)
        )

    def route_responses(received: pa.Table, replies: pa.Table) -> pa.Table:
        responses = _flatten_bodies(replies.sort_by("receiver"))[0].view(
            handler.answer_type
        )
        return _with_responses(received, _merged(received, handler)[1](responses))

    if level.groups == 1:
        return messages.groupBy("receiver").applyInArrow(
            handle_requests, MESSAGE_SCHEMA
        )
    relays = as_work_table(messages).groupBy("receiver")
    parent_responses = compute_responses(
        relays.applyInArrow(forward_requests, MESSAGE_SCHEMA), handler, parent_level
    )
    return relays.cogroup(
        as_work_table(parent_responses).groupBy("sender")
    ).applyInArrow(route_responses, MESSAGE_SCHEMA)


def _merged(received: pa.Table, handler: RequestHandler) -> MergedRequests:
    """Deduplicate a relay's requests and sort by routing key, independent of message order."""
    keyed_rows = _flatten_bodies(received)[0].reshape(
        -1, _ROUTING_KEY_BYTES + handler.width
    )
    routing_keys, rows = map(
        np.ascontiguousarray, np.hsplit(keyed_rows, [_ROUTING_KEY_BYTES])
    )
    (routing_keys, rows), restore = handler.merge(
        (routing_keys.view(np.uint64).ravel(), rows)
    )
    order = np.argsort(routing_keys, kind="stable")
    return (routing_keys[order], rows[order]), lambda responses: restore(
        responses[np.argsort(order)]
    )


def _with_responses(received: pa.Table, responses: np.ndarray) -> pa.Table:
    offsets = _flatten_bodies(received)[1]
    request_width = offsets[-1] // len(responses)
    return received.set_column(
        2, "body", to_binary_array(responses, offsets // request_width)
    )


def _flatten_bodies(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(messages["body"].combine_chunks())
