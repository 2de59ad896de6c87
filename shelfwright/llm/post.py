"""Shuffle many small records between numbered groups by packing them into a few message rows.

With one row per sender-receiver pair, the row count would grow quadratically with the number of
groups, until each row held a single record. Each group therefore sends to at most ``MAX_FAN_OUT``
others. Beyond that, records are relayed: each hop sets one digit of the receiver id and repacks.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# At this fan-out a row still holds about 70 of a block's hashes; two hops reach 67 million groups.
MAX_FAN_OUT = 8192

FieldTypes = Mapping[str, type]


def message_schema(field_types: FieldTypes) -> str:
    """Return the DDL schema of message rows whose records have the given fields."""
    fields = (f"{name} binary" for name in ("route", *field_types))
    return ", ".join(["sender int", "receiver int", *fields])


def _pack_messages(
    sender: int, receivers: np.ndarray, fields: dict[str, np.ndarray | None]
) -> pa.Table:
    """Serialize the fields into one row per distinct receiver. ``receivers`` must be sorted.

    Bytes are grouped by significance so the zero bytes of small values compress well in the shuffle.
    """
    receiver_ids, starts = np.unique(receivers, return_index=True)
    ranges = list(pairwise([*starts, len(receivers)]))

    def serialize(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(ranges), pa.binary())
        byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.copy()
        return pa.array(
            [byte_planes[:, start:end].tobytes() for start, end in ranges], pa.binary()
        )

    header = {
        "sender": np.full(len(receiver_ids), sender, np.int32),
        "receiver": receiver_ids.astype("i4"),
    }
    return pa.table(
        header | {name: serialize(values) for name, values in fields.items()}
    )


def unpack_messages(messages: pa.Table, **field_types: type) -> list[np.ndarray]:
    """Deserialize messages into an array of record senders, followed by one array per field.

    Records are sorted by ascending sender and keep the order in which each sender packed them.
    """
    messages, fields = messages.sort_by("sender"), []
    was_relayed = messages["route"].null_count < len(messages)
    for name, dtype in (
        {"route": np.int32} | field_types if was_relayed else field_types
    ).items():
        width = np.dtype(dtype).itemsize
        chunks = [
            np.frombuffer(buf, np.uint8).reshape(width, -1)
            for buf in messages[name].to_numpy()
        ]
        byte_planes = np.hstack([np.empty((width, 0), np.uint8), *chunks])
        fields.append(byte_planes.T.ravel().view(dtype))
    if was_relayed:
        sender_order = np.argsort(fields[0], kind="stable")
        return [values[sender_order] for values in fields]
    record_counts = np.array([chunk.shape[1] for chunk in chunks], np.int64)
    return [np.repeat(messages["sender"].to_numpy(), record_counts), *fields]


@dataclass(frozen=True)
class Post:
    """Message router for ``nodes`` groups whose ids have ``hops`` digits in base ``fan_out``."""

    nodes: int
    hops: int
    fan_out: int

    @classmethod
    def between(cls, n_nodes: int) -> "Post":
        """Create the router with the fewest hops, breaking ties by smallest fan-out."""
        hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_nodes)
        return cls(n_nodes, hops, next(n for n in count(1) if n**hops >= n_nodes))

    def pack(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Pack one record per entry of the sorted ``receivers`` into messages for delivery."""
        if self.hops == 1:
            return _pack_messages(sender, receivers, {"route": None} | fields)
        return self._hop(0, sender, receivers.astype(np.int32), fields)

    def _hop(self, digit: int, node: int, route: np.ndarray, fields: dict) -> pa.Table:
        """Swap one digit between node and route, so the final route holds the original sender id."""
        stride = self.fan_out**digit
        delta = (
            route // stride % self.fan_out - node // stride % self.fan_out
        ) * stride
        order = np.argsort(delta, kind="stable")
        records = {"route": route - delta} | fields
        return _pack_messages(
            node, node + delta[order], {name: records[name][order] for name in records}
        )

    def deliver(self, messages_df: DataFrame, field_types: FieldTypes) -> DataFrame:
        """Relay messages up to the last hop, which the caller runs by grouping on ``receiver``."""

        def apply_hop(df: DataFrame, digit: int) -> DataFrame:
            def relay(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
                route, *fields = unpack_messages(messages, **field_types)
                return self._hop(
                    digit, key[0].as_py(), route, dict(zip(field_types, fields))
                )

            return df.groupBy("receiver").applyInArrow(
                relay, message_schema(field_types)
            )

        for digit in range(1, self.hops):
            messages_df = apply_hop(messages_df, digit)
        return messages_df
