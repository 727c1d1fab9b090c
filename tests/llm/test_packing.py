"""Sequence packing is valid, near-optimal, and preserves each document's token IDs exactly."""

import random
from collections import Counter

import numpy as np
import pytest

from cardloom.llm.configurations import solve_configurations
from cardloom.llm.encoding import get_tokenizer_path
from cardloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from cardloom.llm.packing_plan import plan_packing
from cardloom.llm.queries import WORD_TOKENIZER
from tests.llm.brute_force import (
    validate_and_count_sequences,
    serialize_token_ids,
    encode_text,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, collect_records


def count_packed_sequences(histogram, capacity, **plan_options):
    pieces = [
        {
            "length": run.length,
            "sequence_id": run.first_sequence + index // run.per_sequence,
            "offset": run.first_offset + index % run.per_sequence * run.length,
        }
        for run in plan_packing(histogram, capacity, **plan_options)
        for index in range(run.pieces)
    ]
    assert Counter(piece["length"] for piece in pieces) == histogram
    return validate_and_count_sequences(pieces, capacity)


def test_linear_program_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    configurations, usage_counts = solve_configurations(sizes, demand, 100)
    assert (configurations @ sizes <= 100).all()
    assert usage_counts @ configurations == pytest.approx(demand)
    assert usage_counts.sum() == pytest.approx(452.25)


def test_configurations_are_optimal_where_best_fit_alone_is_not():
    histogram = {51: 60, 27: 60, 26: 60, 23: 120}
    assert count_packed_sequences(histogram, 100, small_share=1) == 110
    assert count_packed_sequences(histogram, 100, small_share=0.2) == 90


@pytest.mark.parametrize(("groups", "small_share"), [(256, 1 / 3), (40, 0.1), (1, 0.5)])
def test_packing_is_valid_and_near_optimal_for_any_grouping(groups, small_share):
    rng = random.Random(groups)
    lengths = [min(int(rng.lognormvariate(4.5, 1)) + 1, 512) for _ in range(5000)]
    num_sequences = count_packed_sequences(
        Counter(lengths), 512, groups=groups, small_share=small_share
    )
    assert num_sequences <= 1.02 * sum(lengths) / 512


def test_plan_stays_small_for_trillions_of_pieces():
    plan = plan_packing({length: 10**12 // length for length in range(1, 2049)}, 2048)
    assert len(plan) < 50_000


def test_sequences_contain_every_piece_of_every_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, generate_text(30, 0))] * 40,
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows), get_tokenizer_path(WORD_TOKENIZER), capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256)
    packed_pieces = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    assert validate_and_count_sequences(packed_pieces, 256) == len(sequences)

    actual, expected = Counter(), Counter()
    for piece in packed_pieces:
        ids = sequences[piece["sequence_id"]][4 * piece["offset"] :][
            : 4 * piece["length"]
        ]
        actual[piece["doc_id"], piece["piece"], piece["start"], ids] += 1
    for doc_id, text in rows:
        ids = [*encode_text(WORD_TOKENIZER, text), 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            expected[
                doc_id, piece, start, serialize_token_ids(ids[start : start + 256])
            ] += 1
    assert actual == expected


def test_pack_pieces_validates_lengths_and_handles_column_name_collisions(spark):
    columns = dict.fromkeys(["length", "offset", "row", "number"], "bigint")
    packed = collect_records(
        pack_pieces(make_dataframe(spark, columns, [(4, 9, 9, 9)] * 2), capacity=8)
    )
    assert validate_and_count_sequences(packed, 8) == 1 and packed[0]["number"] == 9
    assert pack_pieces(make_dataframe(spark, columns, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_dataframe(spark, columns, [(None,), (0,), (9,)]), capacity=8)
