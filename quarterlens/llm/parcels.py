"""Find which of each task's anchors are duplicated in the corpus, without shuffling one row per anchor.

Anchors are batched into binary messages and routed from their source task to the task that owns their hash
range; responses take the reverse route. All-to-all messaging would grow quadratically with the corpus. Instead,
a task id is treated as a sequence of digits, and each hop replaces one source digit with the destination's.
This bounds each task's fan-out, and a larger corpus only adds hops. A task forwards each anchor at most twice,
however many copies it receives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "sender BIGINT, receiver BIGINT, anchors BINARY"


@dataclass(frozen=True)
class TaskRouter:
    """Multi-hop message router for tasks whose ids have ``hops`` digits in base ``fan_out``."""

    fan_out: int
    hops: int

    @classmethod
    def between(cls, min_tasks: int, max_fan_out: int) -> TaskRouter:
        """Create a router with the fewest hops that connect ``min_tasks``, at ``max_fan_out`` or less per hop."""
        hops = next(
            hops for hops in count(1) if max(max_fan_out, 2) ** hops >= min_tasks
        )
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= min_tasks), hops
        )

    @property
    def tasks(self) -> int:
        """The number of source tasks, which equals the number of hash ranges."""
        return self.fan_out**self.hops

    def tags(self, anchors: np.ndarray) -> np.ndarray:
        """Return a routing tag per anchor: its range id in the upper 32 bits, followed by its own lower 32 bits.

        The number of ranges grows with the corpus, so the collision rate within a range stays constant.
        """
        return (anchors >> 32) * self.tasks >> 32 << 32 | anchors.astype(np.uint32)

    def send(self, sender: int, tags: np.ndarray, hop: int = 0) -> pa.Table:
        """Build the ``MESSAGE_SCHEMA`` rows that forward ascending tags one hop, with at most two copies of each."""
        tags = np.concatenate([tags[:2], tags[2:][tags[2:] != tags[:-2]]])
        place_value = self.fan_out ** (self.hops - 1 - hop)
        digits, starts = np.unique(
            (tags >> 32).astype(np.int64) // place_value % self.fan_out,
            return_index=True,
        )
        payloads = [
            chunk.tobytes()
            for chunk in np.split(tags.astype(self._number_type(hop)), starts[1:])
        ]
        receivers = (
            sender + (digits - sender // place_value % self.fan_out) * place_value
        )
        return pa.table(
            {
                "sender": np.full(len(digits), sender),
                "receiver": receivers,
                "anchors": payloads,
            }
        )

    def answers(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Filter one hop's messages to the anchors that were sent more than once across all tasks."""
        by_receiver = requests.groupBy("receiver")
        if hop == self.hops - 1:
            return by_receiver.applyInArrow(
                lambda messages: self._keep(messages, None, hop), MESSAGE_SCHEMA
            )

        def forward_messages(messages: pa.Table) -> pa.Table:
            return self.send(
                messages["receiver"][0].as_py(),
                np.sort(self.unpack(messages, hop)),
                hop + 1,
            )

        responses_by_sender = self.answers(
            by_receiver.applyInArrow(forward_messages, MESSAGE_SCHEMA), hop + 1
        ).groupBy("sender")
        return by_receiver.cogroup(responses_by_sender).applyInArrow(
            lambda messages, responses: self._keep(messages, responses, hop),
            MESSAGE_SCHEMA,
        )

    def unpack(self, messages: pa.Table, hop: int = 0) -> np.ndarray:
        """Deserialize message tags. The last hop sends only the lower 32 bits, since the receiver is the range id."""
        values = np.frombuffer(
            b"".join(messages["anchors"].to_pylist()), self._number_type(hop)
        )
        if hop < self.hops - 1:
            return values
        return (
            np.repeat(
                messages["receiver"].to_numpy().astype(np.uint64),
                self._sizes(messages, hop),
            )
            << 32
            | values
        )

    def _keep(
        self, messages: pa.Table, responses: pa.Table | None, hop: int
    ) -> pa.Table:
        """Filter messages to the tags in the next hop's responses or, on the last hop, to duplicate tags."""
        tags = self.unpack(messages, hop)
        if responses is None:
            sorted_tags = np.sort(tags)
            is_duplicate = is_in(
                tags, sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1]]
            )
        else:
            is_duplicate = is_in(tags, self.unpack(responses, hop + 1))
        ends = np.cumsum(is_duplicate)[np.cumsum(self._sizes(messages, hop)) - 1]
        payloads = pa.array(
            [
                chunk.tobytes()
                for chunk in np.split(
                    tags[is_duplicate].astype(self._number_type(hop)), ends[:-1]
                )
            ]
        )
        return (
            messages.drop_columns("anchors")
            .append_column("anchors", payloads)
            .filter(pc.not_equal(payloads, b""))
        )

    def _number_type(self, hop: int) -> np.dtype:
        return np.dtype("<u4" if hop == self.hops - 1 else "<u8")

    def _sizes(self, messages: pa.Table, hop: int) -> np.ndarray:
        return (
            pc.binary_length(messages["anchors"]).to_numpy()
            // self._number_type(hop).itemsize
        )


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values in ``value_set``. Arrow's hash lookup is faster than NumPy's sort-based one."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
