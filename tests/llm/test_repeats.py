import random
from collections import Counter

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from terralap.llm.arrays import unpack
from terralap.llm.repeats import remove_repeats, deduplicate_passages
from terralap.llm.suffix_sort import sort_strings
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text
from tests.support.compare import get_physical_plan


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, kept_bytes, tuple(zip(boundaries[::2], boundaries[1::2]))


def assert_matches_brute_force(spark, rows, length, **options):
    result_df = remove_repeats(corpus(spark, rows), length, **options)
    result_rows = result_df.select("row.doc_id", "kept", "spans").collect()
    actual = [
        (doc_id, bytes(kept), tuple(map(tuple, spans)))
        for doc_id, kept, spans in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


def test_shared_passages_duplicates_and_runs_match_brute_force(spark):
    rng = random.Random(0)
    passage = generate_text("hot", 90)
    ascii_text = "".join(map(chr, range(33, 127))) * 3
    excerpts = (
        passage[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(120)
    )
    rows = [
        (n, f"{generate_text(n, 30)} {excerpt} {generate_text(-n, 9)}")
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [
        (200, generate_text(200, 80)),
        (200, generate_text(200, 80)),
        (201, "a" * 150_000),
        (202, "ab" * 101),
    ]
    rows += [
        (
            203,
            f"{generate_text('x', 15_000)}{generate_text('y', 50)}{generate_text('z', 500)}{generate_text('y', 50)}",
        )
    ]
    rows += [
        (204, f"\x01{ascii_text[:200]}\x01"),
        (205, ascii_text[:200]),
        (206, f"{ascii_text[1:200]}\x00"),
    ]
    rows += [
        (207, generate_text("cut", 60)[:150]),
        (208, generate_text("cut", 60)[150:]),
        (209, generate_text("cut", 60)),
    ]
    assert_matches_brute_force(
        spark, [*rows, *EDGE_CASE_ROWS], 200, bucket_bytes=20_000
    )


def test_dense_random_matches_across_many_buckets_match_brute_force(spark):
    rng = random.Random(1)
    texts = (
        "".join(rng.choices("\x00a", [5, 1], k=rng.randrange(300))) for _ in range(150)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), 33, bucket_bytes=1000)


def test_duplicate_rows_spanning_arrow_batches_match_brute_force(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(n % 3, generate_text(n, 60)) for n in range(40) for _ in range(1 + n % 8)]
    assert_matches_brute_force(
        spark, [*rows, (50, generate_text(7, 60)[20:270] + generate_text(50, 30))], 200
    )


def test_heavily_duplicated_text_is_salted_and_removed_from_all_rows(spark):
    text = generate_text("hot", 60)
    other_rows = [(1, f"<{text}>"), (None, generate_text(2, 60))]
    docs_df = corpus(spark, [(None, text)] * 20_000 + other_rows).selectExpr(
        "*", "map(1, 2) AS tags"
    )
    result_df = remove_repeats(docs_df)
    assert "_salt" in get_physical_plan(result_df)
    actual = row_multiset(
        result_df.selectExpr("row.doc_id", "string(kept)", "size(spans)", "row.tags[1]")
    )
    assert actual == {
        (None, "", 1, 2): 20_000,
        (1, "<>", 1, 2): 1,
        (*other_rows[1], 0, 2): 1,
    }


def test_deduplicate_passages_preserves_character_boundaries_and_schema(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"one é{passage}ä two"),
        (2, f"three ©{passage}ö"),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    cleaned_df = deduplicate_passages(corpus(spark, rows))
    assert cleaned_df.dtypes == corpus(spark, rows).dtypes
    assert set(row_multiset(cleaned_df, "doc_id", "text")) == {
        (1, "one  two"),
        (2, "three "),
        *rows[3:],
    }


def test_handles_empty_input_and_rejects_small_min_length(spark):
    assert remove_repeats(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least"):
        remove_repeats(corpus(spark, []), min_length=8)


@hypothesis.settings(deadline=None)
@given(st.lists(st.text("ab", min_size=20, max_size=20), min_size=1))
def test_multikey_quicksort_returns_ranks_and_common_prefix_lengths(strings):
    strings = ["a" * 12 + string for string in strings]
    ranks, prefix_lengths = sort_strings(*unpack(pa.array(strings)))
    sorted_strings = sorted(strings)
    assert [sorted_strings[rank] for rank in ranks] == strings
    for a, b, length in zip(sorted_strings, sorted_strings[1:], prefix_lengths[1:]):
        assert a == b or (a[:length] == b[:length] and a[length] != b[length])
