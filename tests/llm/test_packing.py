from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from parcelyard.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from parcelyard.llm.packing_plan import plan_sequence_packing
from tests.helpers import create_df, in_order, rows_of
from tests.llm.corpora import documents, generate_text

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time as a reference implementation and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidate_pieces := [
            length for length in large_lengths if seq_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_pieces[-1])
            seq_lengths[-1] += candidate_pieces[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_seqs := [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(candidate_seqs))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_sequence_lengths(placements):
    """Return the sorted sequence lengths from (sequence, offset, length) rows, asserting that pieces are contiguous."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


def test_histogram_plan_matches_sequential_packing():
    for seed in range(300):
        rng = Random(seed)
        capacity = rng.randint(1, 60)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=12), k=rng.randrange(150)
        )
        plan = plan_sequence_packing(Counter(lengths), capacity)
        placements = [
            (
                first_sequence + n // per_sequence,
                first_offset + n % per_sequence * length,
                length,
            )
            for length, _, num_pieces, first_sequence, per_sequence, first_offset in plan
            for n in range(num_pieces)
        ]
        assert get_sequence_lengths(placements) == pack_sequentially(lengths, capacity)


def test_plan_stays_small_for_trillions_of_pieces():
    rng = Random(0)
    assert (
        len(
            plan_sequence_packing(
                {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packing_is_global_and_independent_of_partitioning(spark):
    rng = Random(1)
    lengths = [rng.choice([17, 100, rng.randint(1, 100)]) for _ in range(2_000)]
    pieces_df = create_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    single_partition, multi_partition = (
        pack(pieces_df.repartition(count), 100).toArrow() for count in (1, 7)
    )
    assert get_sequence_lengths(
        rows_of(single_partition, "sequence_id", "offset", "length")
    ) == pack_sequentially(lengths, 100)
    assert rows_of(single_partition) == rows_of(multi_partition)


def test_sequences_preserve_all_tokens_of_edge_case_rows(
    spark, vocabulary, library_ids
):
    boundary_texts = [" the" * (size - 1) for size in (63, 64, 65, 128)]
    rows = [
        *enumerate([None, "", generate_text(1, 20_000), *boundary_texts]),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 7]
        for piece, end in enumerate(range(len(ids), 0, -64)[::-1]):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )

    pieces_df = tokenize_and_chunk(
        documents(spark, rows, "length", "ids"), vocabulary, capacity=64, end_id=7
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "1 AS slice", "2 AS row", "'own' AS offset"), 64
    )
    assert rows_of(packed_df, *pieces_df.columns) == in_order(expected)
    assert (
        max(get_sequence_lengths(rows_of(packed_df, "sequence_id", "offset", "length")))
        == 64
    )
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, offset, ids in rows_of(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 64)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        rows_of(pack(tokenize_and_chunk(documents(spark, []), vocabulary, 64, 0), 64))
        == []
    )
