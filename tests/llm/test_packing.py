"""Tests for best-fit packing: comparison with a brute-force reference and document round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetledger.llm import jobs
from fleetledger.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_into_pieces,
    build_sequence_layout,
    pack_pieces,
    pack_shuffled,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    make_doc,
    create_corpus_from_texts,
    generate_text,
)
from tests.support import select_sorted, read_rows, rows_of


def get_validated_sequence_lengths(pieces: list[dict], capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in select_sorted(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_packer_matches_brute_force_best_fit(open_bins):
    packer = BestFitPacker(50, open_bins)
    free_spaces = []
    bin_sizes = Counter()
    for length in random.Random(open_bins).choices(range(1, 51), k=2000):
        space = min((space for space in free_spaces if space >= length), default=50)
        if space < 50:
            free_spaces.remove(space)
        if space > length:
            if len(free_spaces) == open_bins:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(space - length)
        bin_id, offset = packer.place(length)
        assert offset == bin_sizes[bin_id] == 50 - space
        assert packer.n_open == len(free_spaces) <= open_bins
        bin_sizes[bin_id] += length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8, 2).place(9)


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_documents_round_trip_through_packed_sequences(
    spark, encoder, library_ids, in_one_pass
):
    texts = [
        None,
        " the" * 31,
        " the" * 32,
        " the" * 63,
        *(generate_text(count, count) for count in range(40)),
    ]
    docs_df = create_corpus_from_texts(spark, texts).repartition(3)
    packed_df = (
        pack_shuffled(docs_df, encoder, 32, 7)
        if in_one_pass
        else pack_pieces(tokenize_into_pieces(docs_df, encoder, 32, 7), 32)
    )
    pieces = rows_of(packed_df)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in rows_of(assemble_sequences(packed_df))
    }
    assert sorted(get_validated_sequence_lengths(pieces, 32)) == sorted(
        map(len, sequences.values())
    )
    restored = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row["piece"]):
        assert row["start"] == len(restored[row["doc_id"]])
        assert row["length"] == 32 or row["piece"] == 0
        restored[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
    assert restored == {
        doc_id: [*library_ids(text), 7] for doc_id, text in enumerate(texts)
    }
    assert select_sorted(pieces, "doc_id", "piece", "length")[:6] == [
        (0, 0, 1),
        (1, 0, 32),
        (2, 0, 1),
        (2, 1, 32),
        (3, 0, 32),
        (3, 1, 32),
    ]


def test_skewed_doc_id_is_spread_across_lanes_and_packed_efficiently(spark):
    pieces_df = spark.range(20_000).selectExpr(
        "1L AS doc_id",
        "0 AS piece",
        "1 + pmod(hash(id), 200) AS length",
        "'x' AS offset",
    )
    packed = rows_of(pack_pieces(pieces_df, 256, open_bins=512))
    sequence_lengths = get_validated_sequence_lengths(packed, 256)
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 256
    assert max(Counter(row["sequence_id"] >> 32 for row in packed).values()) < 4500


def test_pack_sequences_report_on_sample_corpus(spark, sample, library_ids):
    pieces = rows_of(jobs.pack_sequences(spark, sample))
    ids = {
        row["doc_id"]: np.array([*library_ids(row["text"]), 0], "<u4")
        for row in read_rows(sample, "documents")
    }
    assert all(
        row["ids_crc32"]
        == zlib.crc32(ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )
    sequence_lengths = get_validated_sequence_lengths(pieces, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids.values()))
        > 2048 * (len(sequence_lengths) - 2)
    )


def test_duplicate_documents_get_distinct_copy_ids(spark, encoder):
    packed = rows_of(
        pack_shuffled(
            create_corpus(spark, [make_doc(1, " the" * 40)] * 3).repartition(2),
            encoder,
            32,
        )
    )
    copy_ids = {row["copy_id"] for row in packed}
    assert len(copy_ids) == 3 and set(select_sorted(packed, "copy_id", "piece")) == {
        (copy_id, n) for copy_id in copy_ids for n in (0, 1)
    }


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, encoder, library_ids
):
    pieces = rows_of(build_sequence_layout(odd_docs, encoder))
    expected = []
    for row in EDGE_CASE_ROWS:
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        for piece, chunk in enumerate(
            np.split(ids, range((len(ids) - 1) % 2048 + 1, len(ids), 2048))
        ):
            expected.append(
                {
                    "doc_id": row["doc_id"],
                    "piece": piece,
                    "length": len(chunk),
                    "ids_crc32": zlib.crc32(chunk),
                }
            )
    assert select_sorted(pieces, *expected[0]) == select_sorted(expected, *expected[0])
    get_validated_sequence_lengths(pieces, 2048)
    assert build_sequence_layout(no_docs, encoder).isEmpty()
