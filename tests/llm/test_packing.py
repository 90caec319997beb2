import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macrolake.llm import queries
from macrolake.llm.packing import PackingSettings, assemble_sequences, pack_pieces
from macrolake.llm.packing_plan import best_fit, group_lengths, plan_packing
from macrolake.llm.tokenization import (
    WordEncoder,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_column,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\u180e",
    "'s",
    "'",
    "a",
    "Z9",
]
FRAGMENTS += ["é", "×", "Ωж", "😀", ".", "\x00", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = resolve_tokenizer_path("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def count_sequences(plan):
    return sum(batch.count for batch in plan)


def get_validated_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    word_encoder, tokenizer = encoders
    expected = [np.array(tokenizer.encode(text).ids, "<u4").tobytes() for text in texts]
    assert word_encoder.encode(pa.array(["skipped", *texts])[1:]) == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)), st.integers(1, 30))
def test_packing_plan_assigns_each_piece_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for batch in plan_packing(histogram, 60, num_groups, small_length=10):
        assert batch.count > 0 and 0 < sum(batch.lengths) == 60 - batch.free <= 60
        for length in batch.lengths:
            assigned_counts[length] += batch.count
    assert assigned_counts == histogram


def test_group_lengths_builds_equal_sized_groups_keyed_by_max_length():
    groups = group_lengths({9: 1, 8: 4, 5: 2, 4: 1}, groups=3)
    expected = {9: [(9, 1), (8, 2)], 8: [(8, 2), (5, 1)], 5: [(5, 1), (4, 1)]}
    assert {max_length: list(group) for max_length, group in groups.items()} == expected


def test_packing_plan_outperforms_best_fit_on_its_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert count_sequences(best_fit([], histogram, 100)) == 11_000
    assert (
        count_sequences(plan_packing(histogram, 100, groups=5, small_length=10)) == 9000
    )


def test_packing_report_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, corpus_dir
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    expected = []
    for doc_id, text in read_column(corpus_dir, "documents", "text").items():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece_idx, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece_idx, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    packed_df = queries.packed_sequences(spark, corpus_dir)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    lengths = get_validated_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    texts = {1: generate_text(1, 40), 2: " a" * 15, 3: " a" * 16, **EDGE_CASE_TEXTS}
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, texts), resolve_tokenizer_path(name), 16, end_id=7
    )
    packed_df = pack_pieces(pieces_df, PackingSettings(capacity=16))
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    restored = defaultdict(dict)
    for row in packed_df.orderBy("piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        restored[row.doc_id][row.piece] = ids.tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert [
            token_id for piece in restored[doc_id].values() for token_id in piece
        ] == [*ids, 7]


@pytest.mark.usefixtures("many_tasks")
def test_packing_handles_skewed_lengths_duplicate_rows_and_column_name_collisions(
    spark,
):
    pieces_df = spark.range(30_000).selectExpr(
        "id % 9000 AS doc_id", "0 AS piece", "IF(id % 3 = 0, 7, id % 100 + 1) AS length"
    )
    colliding_df = pieces_df.selectExpr(
        "*", "'a' AS row", "'b' AS number", "'c' AS offset"
    )
    packed_df = pack_pieces(colliding_df, PackingSettings(capacity=100))
    assert (
        packed_df.count() == 30_000
        and max(get_validated_sequence_lengths(packed_df)) == 100
    )
    assert packed_df.columns == [*colliding_df.columns[:-1], "sequence_id", "offset"]
    with pytest.raises(ValueError, match="not 1 to 99 tokens"):
        pack_pieces(pieces_df, PackingSettings(capacity=99))
