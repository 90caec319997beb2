import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from macrolake.llm import edit_distance as distances
from macrolake.llm import line_dedup
from macrolake.llm.edit_distance import (
    greedy_alignment_cost,
    bulk_distances,
    edit_distance,
    edit_distances,
    make_pair_distance_fn,
    pairs_within_edits,
    within_edits,
)
from macrolake.llm.hashing import fold, hash_folded_words, mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    find_connected_components,
    create_documents_df,
    generate_text,
    generate_words,
)

PHRASES = st.lists(st.sampled_from(["", "a", "ab", "é", "abababab", "b" * 20])).map(
    " ".join
)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


def reference_simhash(line_words):
    hashes = hash_folded_words(b" ".join(set(line_words)))[0] >> 32
    bit_blocks = []
    for _ in range(3):
        hashes = mix64(hashes)
        bit_blocks.append(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1))
    return 2 * np.hstack(bit_blocks).sum(axis=0) > len(hashes)


def brute_force_duplicate_lines(texts):
    """Return the (doc_id, line index) of each duplicate line, using all-pairs edit distance."""
    lines = {
        (doc_id, line_idx): b" ".join(line.split())
        for doc_id, text in sorted(texts.items())
        for line_idx, line in enumerate(fold(text or "").split(b"\n"))
        if line.split()
    }

    def are_similar(a, b):
        a, b = sorted((a.decode(), b.decode()), key=len)
        return 5 * (len(b) - len(a)) <= len(b) and 5 * edit_distance(a, b) <= len(b)

    components = find_connected_components(lines.values(), are_similar)
    first_seen = {}
    return {
        pos
        for pos, line in lines.items()
        if first_seen.setdefault(components[line], pos) != pos
    }


@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.text("abcd", max_size=40),
)
def test_edit_distance_and_within_edits_match_levenshtein(first, second, shared):
    first = first + shared + second[:9]
    second = second + shared
    distance = levenshtein(first, second)
    assert edit_distance(first, second) == distance
    assert within_edits(first, second, distance) and not within_edits(
        first, second, distance - 1
    )


@given(PHRASES, PHRASES)
def test_greedy_alignment_cost_is_upper_bound_on_edit_distance(first, second):
    assert greedy_alignment_cost(first, second) >= edit_distance(first, second)
    assert greedy_alignment_cost(first, first) == 0


def test_greedy_alignment_recovers_after_substitutions_deletions_and_insertions():
    line = generate_words("line", 300)
    edited = [
        *line[:40],
        "changed",
        *line[41:90],
        *line[91:200],
        *generate_words("added", 20),
        *line[200:],
    ]
    first, second = " ".join(line), " ".join(edited)
    assert greedy_alignment_cost(first, second) <= edit_distance(first, second) + 5


def test_simhash_packed_counters_match_bitwise_majority():
    lines = [
        [b"%d" % n for n in range(size)] + [b"0"] for size in (1, 2, 255, 256, 7, 2000)
    ]
    expected = [np.packbits(reference_simhash(line)).tolist() for line in lines]
    hashed = hash_folded_words(b"\n".join(map(b" ".join, lines)))
    assert line_dedup.simhash(*hashed, 24).tolist() == expected


@given(st.lists(st.sampled_from([" ", "\n", "a", "b", "aaaaaaa", "é"])).map("".join))
def test_word_hashes_are_equal_iff_words_are_equal(text):
    words, (hashes, counts) = text.split(), hash_folded_words(text.encode())
    assert counts.tolist() == [len(line.split()) for line in text.split("\n")]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    assert len(line_dedup.simhash(hashes, counts[counts > 0], 8)) == np.count_nonzero(
        counts
    )


def test_keeps_one_line_per_duplicate_cluster(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_FINGERPRINTS_PER_BLOCK", 3)
    monkeypatch.setattr(line_dedup, "_LINES_PER_BLOCK", 5)
    original = generate_words("line", 120)
    rng = random.Random(4)
    texts = {
        1: f"Home | About\n\n{' '.join(original)}\n---\nhome about",
        2: "HOME, about!\r\n\n---\nown line\n",
        3: " ".join(reversed(original)),
        4: "Own line.",
        **EDGE_CASE_TEXTS,
    }
    for doc_id in range(10, 70):
        edited = list(original)
        edited[rng.randrange(len(edited))] += "x"
        texts[doc_id] = f"{generate_text(doc_id, 12)}\n{' '.join(edited)}"
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    removed = {
        (doc_id, line) for doc_id, row in results.items() for line in row.removed_lines
    }
    assert removed == brute_force_duplicate_lines(texts)
    assert (
        sum(
            results[doc_id].text == generate_text(doc_id, 12)
            for doc_id in range(10, 70)
        )
        >= 58
    )
    assert [results[n].text for n in (2, 3, 4)] == ["\n---\nown line\n", texts[3], ""]
    assert {n: results[n].text for n in EDGE_CASE_TEXTS} == EDGE_CASE_TEXTS
    assert (results[1].n_lines, results[-5].n_lines, results[1].line) == (5, 0, "other")


@given(
    st.text("ab é", max_size=40), st.lists(st.text("ab é😀", max_size=40), min_size=1)
)
def test_one_to_many_edit_distances_match_levenshtein(text, candidates):
    assert edit_distances(text, candidates).tolist() == [
        levenshtein(text, candidate) for candidate in candidates
    ]


def test_similar_short_lines_share_a_seed_regardless_of_edit_position():
    rng = random.Random(6)
    for _ in range(3000):
        settings = line_dedup.LineSettings(
            similarity=rng.choice([0.4, 0.7, 0.8, 0.9, 1])
        )
        line = edited = "".join(
            rng.choices("abcdefgé", k=rng.randint(1, settings.exact_chars))
        )
        for pos in rng.sample(range(len(line)), settings.allowed_edits(len(line))):
            edited = edited[:pos] + rng.choice(["", "x"]) + edited[pos + 1 :]
        rows, seeds = next(line_dedup.line_seeds([line, edited], settings))
        assert set(seeds[rows == 0]) & set(seeds[rows == 1])


def test_dedup_matches_brute_force_across_line_lengths(spark):
    # The lines and their edits are synthetic test data.
    rng, texts = random.Random(7), {}
    for i, size in enumerate([1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 36] * 4):
        line, pos = generate_words(i, size), rng.randrange(size)
        replacement = [["changed"], [], [line[pos], "more"], [line[pos] + "é"]][i // 12]
        texts[i] = " ".join(line)
        texts[100 + i] = " ".join(line[:pos] + replacement + line[pos + 1 :])
    texts[200] = "".join(generate_words("typos", 20))[:40]
    texts[201] = "".join(
        "0" if pos % 5 == 2 else char for pos, char in enumerate(texts[200])
    )
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    removed = {
        (doc_id, line) for doc_id, row in results.items() for line in row.removed_lines
    }
    assert removed == brute_force_duplicate_lines(texts)
    assert len(removed) > 30 and (201, 0) in removed


def test_corpus_of_blank_lines_is_unchanged(spark):
    texts = {1: "\n---\n", 2: "", 3: None}
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    assert {doc_id: row.text for doc_id, row in results.items()} == texts


@examples(deadline=None)
@given(
    st.lists(st.text("ab é😀", max_size=64), max_size=4), st.sampled_from([0, 64, 65])
)
def test_pair_distance_fn_matches_levenshtein(texts, size):
    texts = [*texts, ("ab" * size)[:size]]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = [levenshtein(a, b) for a in texts for b in texts]
    assert make_pair_distance_fn(texts)(left, right).tolist() == expected


def test_short_line_matcher_agrees_with_edit_distance():
    # The lines and their edits are synthetic test data.
    rng, lines = random.Random(8), []
    for size in (1, 4, 5, 10, 25, 40):
        line = "".join(rng.choices("abcdefgé", k=size))
        for _ in range(20):
            pos = rng.randrange(len(line))
            line = line[:pos] + rng.choice(["", "x", "y" + line[pos]]) + line[pos + 1 :]
            lines.append(line := line or "a")
    left, right = np.indices((len(lines), len(lines))).reshape(2, -1)
    actual = line_dedup._match_short_lines(line_dedup.LineSettings(), pa.array(lines))(
        left, right
    )
    expected = [
        5 * edit_distance(a, b) <= max(len(a), len(b)) for a in lines for b in lines
    ]
    assert actual.tolist() == expected


def test_seeds_are_shuffled_in_multiple_passes(spark, monkeypatch):
    seed_counts = []
    original_shared_seeds = line_dedup._shared_seeds

    def spy_shared_seeds(seeds_df):
        seed_counts.append(seeds_df.distinct().count())
        return original_shared_seeds(seeds_df)

    monkeypatch.setattr(line_dedup, "_shared_seeds", spy_shared_seeds)
    texts = {doc_id: " ".join(generate_words(doc_id, 40)) for doc_id in range(20)}
    texts[20] = texts[3] + " more"
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    assert [doc_id for doc_id, row in results.items() if row.removed_lines] == [20]
    assert sum(seed_counts) == 21 * 32 and 2 * max(seed_counts) < sum(seed_counts)


def test_bulk_distances_are_exact_across_lengths_and_alphabets():
    # The texts and their edits are synthetic test data.
    rng = random.Random(9)
    pairs = [("", ""), ("", "ab"), ("ab", ""), ("a" * 200, "a" * 130)]
    for alphabet in (
        "ab",
        "abcdefgé 😀",
        [chr(0x4E00 + offset) for offset in range(9000)],
    ):
        for size in [1, 63, 64, 65, 128, 129, 300] * 9 + [2100]:
            text = edited = "".join(rng.choices(alphabet, k=size))
            for _ in range(rng.randrange(size)):
                pos = rng.randrange(size)
                replacement = rng.choice(alphabet) * rng.randrange(3)
                edited = edited[:pos] + replacement + edited[pos + 1 :]
            pairs.append((text, edited))
    expected = np.array([edit_distance(*pair) for pair in pairs])
    assert bulk_distances(pairs).tolist() == expected.tolist()
    assert bulk_distances([("", "")] * 30).tolist() == [0] * 30
    assert pairs_within_edits(pairs, expected).all()
    assert not pairs_within_edits(pairs, expected - 1).any()


def test_lines_from_small_buckets_are_compared_in_bulk(monkeypatch):
    monkeypatch.delattr(line_dedup, "each_within_edits")
    texts = [" ".join(generate_words(seed, 40)) for seed in range(60)]
    texts += [
        " ".join(generate_words(n, 40)[: n % 40] + generate_words(-n - 1, 40 - n % 40))
        for n in range(60)
    ]
    lines = pa.array(
        [
            {"length": len(text), "fingerprint": bytes(32), "text": text}
            for text in texts
        ]
    )
    matcher = line_dedup._match_lines(line_dedup.LineSettings(), lines)
    expected = [
        5 * edit_distance(a, b) <= max(len(a), len(b))
        for a, b in zip(texts, texts[60:])
    ]
    assert matcher(np.arange(60), np.arange(60, 120)).tolist() == expected
    assert 0 < sum(expected) < 60


def test_fingerprints_and_seeds_are_computed_in_single_pass(spark, monkeypatch):
    input_columns = []
    original_map_batches = line_dedup.map_batches

    def spy_map_batches(rows, function, ddl):
        input_columns.append(rows.columns)
        return original_map_batches(rows, function, ddl)

    monkeypatch.setattr(line_dedup, "map_batches", spy_map_batches)
    texts = {
        1: generate_text(1, 40),
        2: generate_text(2, 40),
        3: generate_text(1, 40) + " more",
    }
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    assert [doc_id for doc_id, row in results.items() if row.removed_lines] == [3]
    assert input_columns.count(["doc_id", "text"]) == 1


def test_matches_lines_at_max_length_difference(spark):
    # The lines are synthetic test data.
    texts = {}
    for size in range(45, 600, 15):
        for extra in (0, 1):
            line = "".join(generate_words((size, extra), size))[:size]
            texts[size + extra], texts[1000 + size + extra] = (
                line,
                line[: size * 4 // 5 - extra],
            )
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    removed = sorted(doc_id for doc_id, row in results.items() if row.removed_lines)
    assert removed == list(range(1045, 1600, 15))


def test_shared_seeds_require_distinct_lines_of_similar_length(spark):
    max_distance = line_dedup._MAX_GRADE_DISTANCE
    rows = [
        (1, 50, 10),
        (1, 50 + max_distance, -11),
        (1, 51 + 2 * max_distance, 12),
        (2, 50, 10),
        (2, 50, 10),
    ]
    rows += [(3, 70, node) for node in range(100, 400)] * 2 + [(4, 70, 100)]
    keyed_rows = [
        (seed << line_dedup._GRADE_BITS | grade, node) for seed, grade, node in rows
    ]
    shared_df = line_dedup._shared_seeds(
        spark.createDataFrame(keyed_rows, "key long, node long")
    )
    expected = [(1, -11), (1, 10), *((3, node) for node in range(100, 400))]
    assert sorted((row.bucket, row.node) for row in shared_df.collect()) == expected


def test_sampled_seeds_are_smallest_distinct_hashes_even_for_repetitive_lines():
    # The lines are synthetic test data.
    lines = [
        generate_text(1, 300),
        "é😀" * 200,
        generate_text(2, 8) * 90,
        generate_text(3, 25),
    ]
    *_, (rows, seeds) = line_dedup.line_seeds(
        lines, line_dedup.LineSettings(), sampled=True
    )
    base = int(line_dedup._NGRAM_HASH_BASE)
    for row, line in enumerate(lines):
        ngrams = {
            f"{line} {line}"[start : start + 16] for start in range(len(line) + 1)
        }
        hashes = [
            sum(ord(c) * base ** (16 - n) for n, c in enumerate(ngram)) % 2**64
            for ngram in ngrams
        ]
        expected = sorted((mix64(np.array(hashes, np.uint64)) >> 20).tolist())[:32]
        assert seeds[rows == row].tolist() == expected


def test_lightly_edited_lines_are_not_compared_in_full(monkeypatch):
    compared_lengths = []

    def spy_bulk_distances(pairs):
        compared_lengths.extend(len(first) for first, _ in pairs)
        return bulk_distances(pairs)

    monkeypatch.setattr(distances, "bulk_distances", spy_bulk_distances)
    lines = [generate_text(seed, 200)[:1000] for seed in range(40)]
    pairs = [
        (line, f"{line[:100]}changed{line[105:900]}{line[910:]}") for line in lines
    ]
    assert pairs_within_edits(pairs, np.full(40, 200)).all()
    assert max(compared_lengths) < 500


@examples(deadline=None)
@given(st.lists(st.tuples(PHRASES, PHRASES, PHRASES, st.integers(0, 1)), max_size=30))
def test_common_prefix_and_suffix_do_not_affect_matches(cases):
    pairs = [(affix + a + affix, affix + b + affix) for a, b, affix, _ in cases]
    limit_offsets = np.array([case[-1] for case in cases], np.int64)
    limits = (
        np.array([edit_distance(*pair) for pair in pairs], np.int64) - limit_offsets
    )
    assert pairs_within_edits(pairs, limits).tolist() == (limit_offsets == 0).tolist()


def test_skips_edit_distance_for_unrelated_and_lightly_edited_lines(monkeypatch):
    compared_pairs = []

    def spy_bulk_distances(pairs):
        compared_pairs.extend(pairs)
        return bulk_distances(pairs)

    monkeypatch.setattr(distances, "bulk_distances", spy_bulk_distances)
    texts = [generate_text(seed, 200)[:600] for seed in range(80)]
    texts += [f"{line[:100]}changed{line[105:500]}{line[510:]}" for line in texts[:40]]
    lines = pa.array(
        [
            {"length": len(text), "fingerprint": bytes(32), "text": text}
            for text in texts
        ]
    )
    matcher = line_dedup._match_lines(line_dedup.LineSettings(), lines)
    assert (
        matcher(np.arange(80) % 40, np.arange(40, 120)).tolist()
        == [False] * 40 + [True] * 40
    )
    assert len(compared_pairs) == 0


def test_compares_fingerprints_once_for_lines_sharing_many_seeds(spark, monkeypatch):
    member_counts = []
    original_narrow_buckets = line_dedup.narrow_buckets

    def spy_narrow_buckets(members_df, matcher):
        member_counts.append(members_df.count())
        return original_narrow_buckets(members_df, matcher)

    monkeypatch.setattr(line_dedup, "narrow_buckets", spy_narrow_buckets)
    texts = {
        1: generate_text(1, 40),
        2: generate_text(2, 40),
        3: generate_text(1, 40) + " more",
    }
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    assert [doc_id for doc_id, row in results.items() if row.removed_lines] == [3]
    assert member_counts == [2]


@examples(deadline=None)
@given(
    st.lists(PHRASES, min_size=1, max_size=3),
    st.sampled_from([0, 63, 64, 126, 127, 128]),
)
def test_lcs_upper_bound_matches_reference_lcs_length(texts, size):
    def reference_lcs_length(first, second):
        row = np.zeros(len(second) + 1, int)
        second_chars = np.array(list(second), str)
        for char in first:
            row[1:] = np.maximum.accumulate(
                np.maximum(row[1:], row[:-1] + (second_chars == char))
            )
        return row[-1]

    texts = [*texts, ("abb " * size)[:size]]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    lcs_bound = distances.make_lcs_upper_bound_fn(texts)
    assert lcs_bound(left, right, 0).tolist() == [
        reference_lcs_length(a, b) for a in texts for b in texts
    ]
    assert lcs_bound(left, right, 9).tolist() == [
        reference_lcs_length(a[:-9], b[:-9]) for a in texts for b in texts
    ]


def test_edit_matcher_is_exact_at_distance_threshold():
    # The texts and their edits are synthetic test data.
    rng = random.Random(10)
    texts = ["", "", "", "ab", "a" * 200, "a" * 130]
    for alphabet in (
        "ab",
        "aA!á",
        "abcdefgé 😀",
        [chr(0x4E00 + offset) for offset in range(9000)],
    ):
        for size in [1, 62, 63, 64, 65, 126, 127, 300, 700] * 6 + [2100]:
            text = edited = "".join(rng.choices(alphabet, k=size))
            for _ in range(rng.randrange(size // 2 + 1)):
                pos = rng.randrange(size)
                replacement = rng.choice(alphabet) * rng.randrange(3)
                edited = edited[:pos] + replacement + edited[pos + 1 :]
            texts += [text, edited]
    left, right = np.arange(len(texts)).reshape(-1, 2).T
    expected = np.array(list(map(edit_distance, texts[::2], texts[1::2])))
    matcher = distances.make_edit_matcher(texts)
    assert matcher(left, right, expected).all() and matcher(right, left, expected).all()
    assert not matcher(left, right, expected - 1).any()


def test_repeated_line_is_fingerprinted_once_per_task(spark):
    original = generate_text(1, 40)
    settings = line_dedup.LineSettings()
    texts = [(doc_id, "\n".join([original, "Home"] * 2000)) for doc_id in range(6)]
    docs_df = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    sketches_df = line_dedup._sketch_lines(docs_df, settings)
    assert sketches_df.filter("fingerprint IS NOT NULL").count() == 2
    lines = [line.decode() for line in line_dedup._normalised_lines([original, "Home"])]
    long_simhash, short_simhash = map(
        bytes, line_dedup.simhash(*line_dedup._circular_ngram_hashes(lines, 5), 32)
    )
    distinct_df = line_dedup._distinct_lines(sketches_df).select(
        "first", "copies", "fingerprint"
    )
    assert sorted(distinct_df.collect()) == [
        ((0, 0), 12000, long_simhash),
        ((0, 1), 12000, short_simhash),
    ]


def test_near_duplicate_lines_form_one_cluster_across_tasks(spark, many_tasks):
    original = generate_text(1, 40)
    other = generate_text(2, 40)
    texts = {1: f"{original} more\n{original}", 2: other, 3: generate_text(3, 40)}
    texts |= {
        doc_id: f"{original}\n{other}\n{original} more" for doc_id in range(4, 20)
    }
    results = index_by_doc_id(
        line_dedup.remove_duplicate_lines(create_documents_df(spark, texts))
    )
    removed = {
        (doc_id, line) for doc_id, row in results.items() for line in row.removed_lines
    }
    assert removed == brute_force_duplicate_lines(texts) and len(removed) == 49
