"""Test that token pieces match the tokenizer's output and that sequence packing is valid and near-optimal."""

import os
import random
import zlib
from collections import defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterlens.llm import jobs
from quarterlens.llm.genetic import Island
from quarterlens.llm.packing import (
    SearchConfig,
    evolve_pools,
    pack_pieces,
    build_sequences,
)
from quarterlens.llm.tokens import (
    WordTokenCache,
    encodes_word_by_word,
    tokenize_into_pieces,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows
from tests.support import assert_rows, collect_column, collect_records

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "word_bpe_49k.json"))
ENCODER = WordTokenCache(TOKENIZER)


def expected_pieces(texts, max_length, tokenizer=TOKENIZER):
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_adversarial_lengths(num_bins):
    """Generate triples of lengths that exactly fill bins of size 1000, an optimum that best-fit packing misses."""
    rng = random.Random(3)
    pairs = [
        (first, rng.randint(250, (1000 - first) // 2))
        for first in (rng.randint(380, 490) for _ in range(num_bins))
    ]
    return sorted(
        (length for a, b in pairs for length in (a, b, 1000 - a - b)), reverse=True
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"aAsStT'.,!-_1 \n\x0b\x1c\xa0<|>éΣİ̸́=", "<|endoftext|>", "<|ENDOFTEXT|>"]
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(parts):
    text = "".join(parts).encode()
    assert ENCODER.of_words([text, b"", text]) == [
        ENCODER.of_whole(text),
        b"",
        ENCODER.of_whole(text),
    ]


def test_skipping_normalization_for_alphabetic_words_preserves_ids():
    rng = random.Random(17)
    letters = sorted(ENCODER.letters)
    words = [
        f"{letter}{''.join(rng.choices(letters, k=count))}".encode()
        for letter in letters
        for count in range(4)
    ]
    assert set("aZéßΣж") <= ENCODER.letters and ENCODER.of_words(words) == list(
        map(ENCODER.of_whole, words)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text(frame):
    path = TOKENIZER_DIR / "byte_bpe_50k.json"
    text = "The cat  sat.\n\nIt slept."
    pieces_df = tokenize_into_pieces(
        frame(DOCUMENTS_SCHEMA, [(1, text, None)]), 4, str(path)
    )
    assert_rows(
        pieces_df, expected_pieces([(1, text)], 4, Tokenizer.from_file(str(path)))
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["new york"]),
        lambda tokenizer: tokenizer.enable_truncation(512),
    ],
)
def test_incompatible_tokenizer_config_disables_per_word_encoding(change):
    tokenizer = Tokenizer.from_str(TOKENIZER.to_str())
    assert encodes_word_by_word(tokenizer)
    change(tokenizer)
    assert not encodes_word_by_word(tokenizer)


def test_job_packs_sample_into_minimum_number_of_sequences(
    spark, small_sample, small_texts
):
    packed_df = jobs.pack_sequences(spark, small_sample)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(small_texts.items(), 4096)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(collect_records(packed_df), 4096) == -(
        -sum(piece[3] for piece in expected) // 4096
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_docs, 512), 512, SearchConfig(pool_pieces=64)
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces([row[:2] for row in edge_case_rows()], 512),
    )
    rows = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(build_sequences(packed_df))
    }
    assert validate_and_count_sequences(rows, 512) == len(sequences)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )


def test_genetic_packing_outperforms_best_fit_and_overwrites_conflicting_columns(frame):
    lengths = make_adversarial_lengths(40)
    best_fit_bins = (
        Island(np.array(lengths), 1000, np.random.default_rng(0)).founders(1)[0].max()
        + 1
    )
    pieces_df = frame(
        "length INT, offset STRING, piece_id STRING, piece STRING",
        [(n, "x", "y", "z") for n in lengths],
    )
    packed_rows = collect_records(
        pack_pieces(pieces_df, 1000, SearchConfig(population=8, offspring=300))
    )
    assert sorted(row["length"] for row in packed_rows) == sorted(lengths)
    assert {(row["piece_id"], row["piece"]) for row in packed_rows} == {("y", "z")}
    assert 40 <= validate_and_count_sequences(packed_rows, 1000) < best_fit_bins


def test_evolution_improves_on_initial_population_and_respects_capacity():
    island = Island(
        np.array(make_adversarial_lengths(60)), 1000, np.random.default_rng(0)
    )
    initial_population = island.founders(6)
    evolved_population = island.evolve(initial_population, 6, 1500)
    assert island.cost(evolved_population[0])[0] < min(
        island.cost(bins)[0] for bins in initial_population
    )
    assert all(
        0 < load <= 1000
        for bins in evolved_population
        for load in np.bincount(bins, island.lengths)
    )


def test_default_search_closes_most_of_optimality_gap_on_full_pool(frame):
    lengths = make_adversarial_lengths(2730)
    best_fit_bins = (
        Island(np.array(lengths), 1000, np.random.default_rng(0)).founders(1)[0].max()
        + 1
    )
    actual_bins = validate_and_count_sequences(
        collect_records(pack_pieces(frame("length INT", zip(lengths)), 1000)), 1000
    )
    assert actual_bins - 2730 < 0.2 * (best_fit_bins - 2730)


def test_small_inputs_match_brute_force_optimum():
    def count_next_fit_bins(lengths) -> int:
        count, remaining = 0, 0
        for length in lengths:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 40 - length)
            )
        return count

    rng, num_improved = np.random.default_rng(4), 0
    for lengths in -np.sort(-rng.integers(8, 21, (150, 7))):
        island = Island(lengths, 40, rng)
        optimum = min(map(count_next_fit_bins, set(permutations(lengths.tolist()))))
        initial_population = island.founders(SearchConfig.population)
        assert (
            island.cost(
                island.evolve(
                    initial_population,
                    SearchConfig.population,
                    3 * SearchConfig.offspring,
                )[0]
            )[0]
            == optimum
        )
        num_improved += island.cost(initial_population[0])[0] > optimum
    assert num_improved


def test_ring_migration_propagates_best_packing_to_next_island(frame):
    def get_best_costs(epochs: int) -> list:
        packings_df = evolve_pools(
            pool_df, 1, 1000, SearchConfig(islands=4, epochs=epochs, offspring=0)
        )
        return collect_column(packings_df.filter("elite"), "cost", "island")

    pool_df = frame(
        "pool BIGINT, lengths ARRAY<INT>", [(0, make_adversarial_lengths(300))]
    )
    initial_costs = get_best_costs(1)
    assert (
        get_best_costs(2)
        == [
            min(initial_costs[island - 1], initial_costs[island]) for island in range(4)
        ]
        != initial_costs
    )


def test_empty_input_produces_no_pieces(no_docs):
    assert pack_pieces(tokenize_into_pieces(no_docs, 8), 8).count() == 0


def test_raises_when_piece_exceeds_capacity(frame):
    with pytest.raises(Exception, match="length must be 1 to 8"):
        pack_pieces(frame("length INT", [(9,)]), 8)
