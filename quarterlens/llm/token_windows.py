"""Align two tokenizations of the same texts, window by window.

An anchor is a byte offset at which both tokenizations start a space-prefixed token, so no link can cross it.
Anchors split a document into windows of about one word. A window's alignment depends only on its two id
sequences, so it is computed once and cached with those sequences as the key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterlens.llm.vocabularies import Vocabulary

ALIGNMENT_SCHEMA = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, links: binary>"

# Delimiters after an id in the serialized groups: within one side of a group, after its first side, after its second.
_DELIMITERS = ",|;"


class Aligner:
    """Aligns successive batches of texts and caches the alignments of recurring windows."""

    def __init__(self, first: Vocabulary, second: Vocabulary) -> None:
        self.vocabularies = (first, second)
        self.sizes = [
            pc.binary_length(vocab.spellings).to_numpy() for vocab in self.vocabularies
        ]
        self.spaced = [
            np.array(pc.starts_with(vocab.spellings, " "))
            for vocab in self.vocabularies
        ]
        max_vocab_size = max(map(len, self.sizes))
        self.id_type = np.dtype("<u2" if max_vocab_size < 1 << 16 else "<u4")
        self.divider = np.iinfo(self.id_type).max
        self.labels = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(max_vocab_size)
                for delimiter in _DELIMITERS
            ],
            pa.binary(),
        )
        self.memo = self._align_windows(pa.array([], pa.binary()))
        self.aligned_windows = 0

    def align(self, texts: list[bytes]) -> pa.StructArray:
        """Return an ``ALIGNMENT_SCHEMA`` struct for each text.

        Texts that are empty or fail to round-trip through either vocabulary get no tokens.
        """
        prefixed_texts = pa.array([b" " + text for text in texts], pa.binary())
        tokens, is_valid = [], np.array(list(map(bool, texts)))
        for vocab in self.vocabularies:
            encoded = [vocab.encode(text.decode(errors="replace")) for text in texts]
            ids, counts = np.concatenate(encoded), np.array(list(map(len, encoded)))
            is_valid &= np.array(
                pc.equal(
                    _concat_parts(vocab.spellings.take(ids), _sizes_to_offsets(counts)),
                    prefixed_texts,
                )
            )
            tokens.append((ids, counts))

        keys, anchors = self._windows(
            [ids[np.repeat(is_valid, counts)] for ids, counts in tokens]
        )
        windows = self._look_up(keys)
        doc_offsets = np.searchsorted(
            anchors,
            _sizes_to_offsets(pc.binary_length(prefixed_texts).to_numpy() * is_valid),
        )
        links = _concat_parts(windows["links"], doc_offsets)
        columns = {
            "n_a": tokens[0][1] * is_valid,
            "n_b": tokens[1][1] * is_valid,
            "n_groups": np.diff(
                _sizes_to_offsets(windows["n_groups"].to_numpy())[doc_offsets]
            ),
            "n_links": pc.binary_length(links).to_numpy().astype(np.int64)
            // (2 * self.id_type.itemsize),
            "groups": pc.binary_slice(
                _concat_parts(windows["groups"], doc_offsets), 0, -1
            ).view(pa.string()),
            "links": links,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _windows(
        self, ids_by_side: list[np.ndarray]
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return each window's key (both id sequences, each followed by a separator) and starting byte offset."""
        word_start_indices = [
            np.flatnonzero(has_space.take(ids))
            for has_space, ids in zip(self.spaced, ids_by_side)
        ]
        byte_offsets = [
            _sizes_to_offsets(sizes.take(ids))
            for sizes, ids in zip(self.sizes, ids_by_side)
        ]
        word_offsets = [
            offsets[indices]
            for offsets, indices in zip(byte_offsets, word_start_indices)
        ]
        start_counts = np.zeros(byte_offsets[0][-1], np.int8)
        for offsets in word_offsets:
            start_counts[offsets] += 1
        key_parts = [
            _slice_as_binary(
                ids.astype(self.id_type),
                np.append(indices[start_counts[offsets] == 2], len(ids)),
            )
            for ids, indices, offsets in zip(
                ids_by_side, word_start_indices, word_offsets
            )
        ]
        separator = np.array(self.divider, self.id_type).tobytes()
        return pc.binary_join_element_wise(*key_parts, b"", separator), np.flatnonzero(
            start_counts == 2
        )

    def _look_up(self, keys: pa.BinaryArray) -> pa.RecordBatch:
        """Return each window's alignment. To bound its size, the cache keeps only this batch's hits and repeated keys."""
        encoded_keys = pa.concat_arrays([self.memo["key"], keys]).dictionary_encode()
        uncached_keys = encoded_keys.dictionary[len(self.memo) :]
        indices = encoded_keys.indices[len(self.memo) :]
        alignments = pa.concat_batches([self.memo, self._align_windows(uncached_keys)])
        self.memo = alignments.filter(np.bincount(encoded_keys.indices.to_numpy()) > 1)
        self.aligned_windows += len(uncached_keys)
        return alignments.drop_columns("key").take(indices)

    def _align_windows(self, keys: pa.BinaryArray) -> pa.RecordBatch:
        """Align the concatenated windows. Each span between consecutive token ends from either side is one link."""
        flat_ids = np.frombuffer(
            _concat_parts(keys, np.array([0, len(keys)]))[0].as_py(), self.id_type
        )
        is_separator = flat_ids == self.divider
        counts = (np.diff(np.flatnonzero(is_separator), prepend=-1) - 1).reshape(-1, 2)
        is_second = np.repeat(np.tile([False, True], len(keys)), counts.ravel())
        ids_by_side = (
            flat_ids[~is_separator][~is_second],
            flat_ids[~is_separator][is_second],
        )
        byte_offsets = [
            _sizes_to_offsets(sizes.take(ids))
            for sizes, ids in zip(self.sizes, ids_by_side)
        ]

        end_flags = np.zeros(byte_offsets[0][-1] + 1, np.int8)
        for bit, offsets in enumerate(byte_offsets):
            end_flags[offsets[1:]] |= 1 << bit
        link_ends = np.flatnonzero(end_flags)
        steps = [end_flags[link_ends] >> bit & 1 for bit in range(2)]
        links = np.column_stack(
            [ids[_sizes_to_offsets(step)[:-1]] for ids, step in zip(ids_by_side, steps)]
        )

        group_end_masks = [end_flags[offsets[1:]] == 3 for offsets in byte_offsets]
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(is_group_end), prepend=-1)
                for is_group_end in group_end_masks
            ]
        )
        token_sides = np.repeat(np.tile([0, 1], len(group_sizes)), group_sizes.ravel())
        label_indices = np.empty(len(token_sides), np.int64)
        for side, (ids, is_group_end) in enumerate(zip(ids_by_side, group_end_masks)):
            label_indices[token_sides == side] = len(_DELIMITERS) * ids.astype(
                np.int64
            ) + is_group_end * (side + 1)

        window_offsets = _sizes_to_offsets(counts[:, 0])
        return pa.record_batch(
            {
                "key": keys,
                "n_groups": np.diff(
                    _sizes_to_offsets(group_end_masks[0])[window_offsets]
                ),
                "groups": _concat_parts(
                    self.labels.take(label_indices),
                    _sizes_to_offsets(counts.sum(axis=1)),
                ),
                "links": _slice_as_binary(
                    links.ravel(),
                    2
                    * np.searchsorted(
                        link_ends, byte_offsets[0][window_offsets], side="right"
                    ),
                ),
            }
        )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def _slice_as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return the bytes of the values between each pair of consecutive bounds, without copying."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _concat_parts(parts: pa.BinaryArray, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the parts between each pair of consecutive bounds into one value, without copying."""
    _, offsets, data = parts.buffers()
    return _slice_as_binary(
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int32)[parts.offset + bounds],
    )
