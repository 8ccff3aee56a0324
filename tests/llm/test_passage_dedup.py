from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from tests.support.compare import assert_same_rows
from tillwright.llm import passage_dedup, span_index
from tillwright.llm.arrays import mix64
from tillwright.llm.batches import apply_batch_udf
from tillwright.llm.passage_dedup import (
    compact_windows,
    find_repeated_passages,
    remove_repeated_passages,
    hash_shingles,
)


def get_words_after_dedup(spark, rows: list[tuple]) -> dict:
    return {
        row.doc_id: row.text.split()
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }


def reference_duplicate_starts(texts: list[list[str]]) -> list[set[int]]:
    """Return, per text, the offsets of 50-word runs with Jaccard similarity >= 0.8 to any run of an earlier text."""
    inverted_index, starts = {}, []
    for text in texts:
        shingles = [tuple(text[n : n + 5]) for n in range(len(text) - 4)]
        runs = [frozenset(shingles[n : n + 46]) for n in range(len(shingles) - 45)]
        candidates = [
            {other for shingle in run for other in inverted_index.get(shingle, ())}
            for run in runs
        ]
        starts.append(
            {
                n
                for n, run in enumerate(runs)
                if any(len(run & c) >= 0.8 * len(run | c) for c in candidates[n])
            }
        )
        for run in runs:
            for shingle in run:
                inverted_index.setdefault(shingle, []).append(run)
    return starts


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=6, max_size=80), st.integers(1, 6))
def test_compact_windows_assign_each_run_its_min_hash_once(tokens, width):
    hashes = mix64(np.array(tokens, np.uint64) + np.array([[0], [100]], np.uint64))
    min_hashes, window_starts = compact_windows(hashes, width)
    run_starts = [
        offset + start
        for offset in (0, len(tokens))
        for start in range(len(tokens) - width + 1)
    ]
    assert set(window_starts) <= set(run_starts) and len(set(window_starts)) == len(
        window_starts
    )
    expected = [hashes.ravel()[start : start + width].min() for start in run_starts]
    assert (
        min_hashes[np.searchsorted(window_starts, run_starts, "right") - 1].tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=4, max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_batched_windows_match_per_text_windows(texts, width):
    hashes = [mix64(np.array([text], np.uint64)) for text in texts]
    sizes = np.array(list(map(len, texts)))
    per_text = [compact_windows(text_hashes, width) for text_hashes in hashes]
    min_hashes, window_starts = compact_windows(np.hstack(hashes), width, sizes)
    assert min_hashes.tolist() == [
        value for text_min_hashes, _ in per_text for value in text_min_hashes.tolist()
    ]
    assert window_starts.tolist() == [
        offset + start
        for (_, starts), offset in zip(per_text, sizes.cumsum() - sizes)
        for start in starts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"A", b"\0", b" ", b"\n", b"eightbyt", b"12345678"])
        ).map(b"".join)
    )
)
def test_shingle_hashes_match_iff_words_match(texts):
    shingles = [
        pair
        for text in texts
        for pair in zip(text.lower().split(), text.lower().split()[1:])
    ]
    hashes = [
        value
        for text_hashes in hash_shingles(texts, 2)
        for value in text_hashes.tolist()
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = words(50, 1)
    short_passage = words(40, 2)
    contexts = {
        n: (
            [*words(n % 90, 100 + n), f"before{n}"],
            [f"after{n}", *words(n % 70, 900 + n)],
        )
        for n in range(300)
    }
    texts = {
        n: [*prefix, *[passage, short_passage, []][n % 3], *suffix]
        for n, (prefix, suffix) in contexts.items()
    }
    expected = texts | {n: contexts[n][0] + contexts[n][1] for n in range(3, 300, 3)}
    assert (
        get_words_after_dedup(spark, [(n, " ".join(text)) for n, text in texts.items()])
        == expected
    )


def test_finds_duplicate_when_shingles_first_occur_in_other_documents(spark):
    passage = words(55, 6)
    texts = [
        [*words(30, 200 + n), *passage[n : n + 5], *words(30, 300 + n)]
        for n in range(51)
    ]
    texts += [["first", *passage], ["second", *passage]]
    expected = dict(enumerate([*texts[:-1], ["second"]]))
    assert (
        get_words_after_dedup(
            spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
        )
        == expected
    )


def replace_words(passage: list[str], positions: list[int], seed: int) -> list[str]:
    return [
        f"edit{seed}.{position}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def test_finds_duplicate_when_signatures_first_occur_in_false_positives(spark):
    passage = words(52, 6)
    false_positives = [
        replace_words(passage, [7 + n % 13, 27 + n % 17], n) for n in range(40)
    ]
    texts = [*false_positives, *[[f"start{n:02}", *passage] for n in range(20)]]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    assert get_words_after_dedup(spark, rows) == {
        n: text if n <= 40 else text[:1] for n, text in enumerate(texts)
    }

    matches_df = find_repeated_passages(documents(spark, rows))
    size = len(rows[-1][1].encode())
    assert matches_df.filter("source_id < 40 or source_id >= doc_id").count() == 0
    assert_same_rows(
        matches_df.drop("source_id"),
        [(n, 8, size, 8, size, 1.0) for n in range(41, 60)],
    )


def test_finds_near_duplicate_when_match_follows_many_false_positives(spark):
    passage = words(52, 6)
    false_positives = [
        replace_words(passage, [7 + n % 13, 27 + n % 17], n) for n in range(40)
    ]
    texts = [
        *false_positives,
        passage,
        *[replace_words(passage, [21 + n], 100 + n) for n in range(5)],
    ]
    assert [bool(starts) for starts in reference_duplicate_starts(texts)[40:]] == [
        False
    ] + [True] * 5
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    matches_df = find_repeated_passages(documents(spark, rows)).filter("doc_id >= 40")
    sizes = [len(text.encode()) for _, text in rows]
    assert_same_rows(
        matches_df, [(n, 0, sizes[n], 40, 0, sizes[40], 41 / 51) for n in range(41, 46)]
    )


def test_near_duplicates_in_template_variants_match_brute_force(spark):
    rng, template = random.Random(7), words(70, 11)
    variants = [
        replace_words(template, [n + rng.randrange(17) for n in (0, 17, 34, 51)], seed)
        for seed in range(60)
    ]
    texts = [
        *variants,
        *[
            replace_words(template, [rng.randrange(70)], 100 + seed)
            for seed in range(30)
        ],
    ]
    texts += [
        replace_words(rng.choice(texts), [rng.randrange(70)], 200 + seed)
        for seed in range(30)
    ]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    starts = reference_duplicate_starts(texts)
    assert sum(map(len, starts)) > 500
    for row in remove_repeated_passages(documents(spark, rows)).collect():
        text, expected_starts = rows[row.doc_id][1].encode(), starts[row.doc_id]
        removed = {
            n
            for start, end in row.spans
            for n in range(len(text[:start].split()), len(text[:end].split()))
        }
        assert {start + n for start in expected_starts for n in range(5, 45)} <= removed
        assert removed <= {start + n for start in expected_starts for n in range(50)}


def test_removes_all_exact_duplicates_among_passage_variants(spark):
    rng = random.Random(5)
    variants = [words(140, seed) for seed in range(3)]
    for i in range(150):
        variants.append(
            replace_words(rng.choice(variants), rng.sample(range(140), 3), i)
        )
    excerpts = [
        variant[rng.randrange(40) : rng.randrange(95, 140)]
        for variant in rng.choices(variants, k=400)
    ]
    texts = [
        [*first, f"between{n}", *second]
        for n, (first, second) in enumerate(zip(excerpts[::2], excerpts[1::2]))
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    spans = {row.doc_id: row.spans for row in deduped_df.collect()}
    first_occurrences = {}
    n_duplicates = 0
    for i, text in enumerate(texts):
        for offset in range(len(text) - 49):
            if first_occurrences.setdefault(
                tuple(text[offset : offset + 50]), (i, offset)
            ) <= (i, offset - 50):
                end = len(" ".join(text[: offset + 50]).encode())
                start, n_duplicates = (
                    end - len(" ".join(text[offset : offset + 50]).encode()),
                    n_duplicates + 1,
                )
                assert any(span.start <= start and end <= span.end for span in spans[i])
    assert n_duplicates > 5000


def test_edited_passage_precision_and_recall_against_brute_force(spark):
    rng = random.Random(3)
    texts = [words(150, seed) for seed in range(25)]
    for i in range(50):
        passage = texts[i % 25][rng.randrange(40) : rng.randrange(100, 150)]
        for edit in range(i % 5):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randint(0, 1)] = [
                f"edit{i}.{edit}"
            ] * rng.randint(0, 1)
        texts.append([*words(30, 500 + i), *passage, *words(30, 700 + i)])
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]

    removed = [set() for _ in texts]
    for match in find_repeated_passages(documents(spark, rows)).collect():
        text = rows[match.doc_id][1].encode()
        assert match.source_id < match.doc_id and match.similarity >= 0.8
        removed[match.doc_id] |= set(
            range(len(text[: match.start].split()), len(text[: match.end].split()))
        )
    starts = reference_duplicate_starts(texts)
    assert all(
        actual <= {start + n for start in expected for n in range(50)}
        for actual, expected in zip(removed, starts)
    )
    detected = [
        actual >= set(range(start + 5, start + 45))
        for actual, expected in zip(removed, starts)
        for start in expected
    ]
    assert len(detected) > 1000 and sum(detected) >= 0.99 * len(detected)


def test_finds_short_passages_just_above_similarity_threshold(spark):
    originals = [words(50, 5000 + n) for n in range(2000)]
    texts = [
        *originals,
        *[replace_words(text, [4 + n % 42], n) for n, text in enumerate(originals)],
    ]
    matches = find_repeated_passages(
        documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    ).collect()
    assert all(
        (row.source_id, row.similarity) == (row.doc_id - len(originals), 41 / 51)
        for row in matches
    )
    assert len(matches) >= 0.98 * len(originals)


def test_matches_report_both_spans_ignoring_case_and_whitespace(spark):
    passage = generate_text(60, 4)
    reformatted = passage.replace(" ", "\n ").replace("ka", "KA")
    size = len(passage.encode())
    reformatted_size = len(reformatted.encode())
    rows = [
        (1, f"é {passage} end"),
        (2, f"other start {reformatted}"),
        (3, f"é {passage} end"),
    ]
    expected = [
        (2, 12, 12 + reformatted_size, 1, 3, 3 + size, 1.0),
        (3, 0, size + 7, 1, 0, size + 7, 1.0),
    ]
    assert_same_rows(find_repeated_passages(documents(spark, rows)), expected)


def test_removes_duplicates_within_a_document(spark):
    passage = words(80, 5)
    remaining_words = get_words_after_dedup(
        spark, [(1, " ".join([*passage, "between", *passage])), (2, "la " * 50_000)]
    )
    assert remaining_words == {1: [*passage, "between"], 2: ["la"] * 50}


def test_trims_long_word_repetition_when_first_occurrence_is_too_short_to_match(spark):
    earlier = [*words(20, 7), *["la"] * 30, *words(20, 8)]
    later = [*["la"] * 200, *words(60, 9), *["la"] * 55, "end"]
    remaining_words = get_words_after_dedup(
        spark, [(1, " ".join(earlier)), (2, " ".join(later))]
    )
    assert remaining_words == {1: earlier, 2: [*["la"] * 50, *words(60, 9), "end"]}


def test_searches_in_small_batches_and_removes_spans_without_python_udf(
    spark, plan_of, monkeypatch
):
    sizes, materialize = [], passage_dedup.materialize
    long_text = F.repeat(F.lpad(F.col("id").cast("string"), 2, "0"), 100_000)
    batch_size = apply_batch_udf(
        lambda texts: [texts.nbytes] * len(texts), "long", long_text
    ).alias("size")

    def spy(df, **options):
        sizes.extend(
            row.size
            for row in spark.range(90, numPartitions=1).select(batch_size).collect()
        )
        return materialize(df, **options)

    monkeypatch.setattr(passage_dedup, "materialize", spy)
    deduped_df = remove_repeated_passages(
        documents(
            spark, [(1, generate_text(60, 4)), (2, f"é {generate_text(60, 4)} end")]
        )
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: generate_text(60, 4),
        2: "é  end",
    }
    assert max(sizes) < 5 << 20
    assert not [
        line
        for line in plan_of(deduped_df).splitlines()
        if "EvalPython" in line and "text#" in line
    ]


def test_sparse_ids_do_not_increase_window_shuffle_size(spark, monkeypatch):
    shuffle_sizes = []
    map_buckets = span_index.map_buckets

    def spy(payloads_df, *args):
        shuffle_sizes.append(payloads_df.agg(F.sum(F.length("parcel"))).first()[0])
        monkeypatch.undo()
        return map_buckets(payloads_df, *args)

    for ids in (range(200), sorted(random.Random(1).sample(range(2**62), 200))):
        monkeypatch.setattr(span_index, "map_buckets", spy)
        texts = {doc_id: words(60, seed) for seed, doc_id in enumerate(ids)}
        assert (
            get_words_after_dedup(
                spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
            )
            == texts
        )
    assert shuffle_sizes[1] < 1.01 * shuffle_sizes[0]


def test_preserves_text_of_edge_case_rows(spark):
    deduped_df = remove_repeated_passages(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        list({(row[0], row[1] or "") for row in make_edge_case_rows()}),
    )


def test_handles_empty_input(spark):
    assert get_words_after_dedup(spark, []) == {}
