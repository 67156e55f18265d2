import zlib
from collections import Counter, defaultdict
from itertools import combinations

from terralap.llm import sharding
from terralap.llm.sharding import shard_documents
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, corpus, generate_text

UNIQUE_ROWS = [(n, generate_text(n, 5 + n % 30)) for n in range(400)]
DUPLICATE_ROWS = [
    (1000 + 10 * n + copy, generate_text(-n, 12))
    for n in range(1, 40)
    for copy in range(2 + n % 5)
]


def assert_balanced_shards(assignments, rows, num_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    sizes = [size for _, size, *_ in assignments]
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row[3] == shard]
        assert sorted(row[4] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row[1] for row in shard_rows) - sum(sizes) / num_shards) <= max(
            sizes
        )
    assert {row[3] for row in assignments} <= set(range(num_shards))


def test_duplicate_texts_are_colocated_regardless_of_partitioning(spark):
    rows = [*UNIQUE_ROWS, *DUPLICATE_ROWS, *EDGE_CASE_ROWS]
    assignments = row_multiset(shard_documents(corpus(spark, rows)))
    assert_balanced_shards(list(assignments.elements()), rows, 8)
    shards_by_text = defaultdict(set)
    for doc_id, _, _, shard, _ in assignments:
        shards_by_text[dict(DUPLICATE_ROWS).get(doc_id)].add(shard)
    assert all(len(shards_by_text[text]) == 1 for _, text in DUPLICATE_ROWS)
    assert (
        row_multiset(shard_documents(corpus(spark, rows, partitions=1))) == assignments
    )


def test_oversized_duplicate_group_is_split_across_few_shards(spark):
    rows = [*UNIQUE_ROWS, *((n, "the same text " * 7) for n in range(1000, 1300))]
    assignments = shard_documents(corpus(spark, rows)).collect()
    assert_balanced_shards(assignments, rows, 8)
    assert len({row.shard for row in assignments if row.doc_id >= 1000}) <= 5


def test_duplicate_rows_are_numbered_consecutively_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_NUMBERED_TOGETHER", 10)
    df = spark.range(216).selectExpr(
        "CASE WHEN id < 10 THEN 1 WHEN id = 10 THEN 2 END AS doc_id"
    )
    numbered_rows = (
        sharding._number_duplicates(df)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    counts = {1: 10, 2: 1, None: 205}
    expected = [
        (doc_id, copy + 1) for doc_id, count in counts.items() for copy in range(count)
    ]
    assert Counter(row[:2] for row in numbered_rows) == Counter(expected)
    assert (
        len(
            {
                partition_id
                for doc_id, _, partition_id in numbered_rows
                if doc_id is None
            }
        )
        > 2
    )


def test_supplied_edges_are_cut_far_less_often_than_with_random_sharding(spark):
    edges = [(a, b) for a in range(400) for b in range(a - a % 8, a)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assignments = shard_documents(corpus(spark, UNIQUE_ROWS), 4, edges_df).collect()
    assert_balanced_shards(assignments, UNIQUE_ROWS, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def test_finds_minimum_bisection_of_small_graph_and_logs_early_stop(spark, caplog):
    rows = [(n, f"text {n:02d}") for n in range(16)]
    edges = [(a, b) for a in range(8) for b in range(a - a % 4, a)]
    edges_df = spark.createDataFrame(edges, "a long, b long")

    def count_cut_edges(doc_ids):
        return sum((a in doc_ids) != (b in doc_ids) for a, b in edges)

    def get_first_shard(**options):
        assignments_df = shard_documents(corpus(spark, rows), 2, edges_df, **options)
        return {row.doc_id for row in assignments_df.where("shard = 0").collect()}

    first_shard = get_first_shard()
    assert len(first_shard) == 8 and count_cut_edges(first_shard) == min(
        map(count_cut_edges, combinations(range(16), 8))
    )
    assert "Stopped" not in caplog.text
    assert (
        f"after 0 sweeps with {count_cut_edges(get_first_shard(max_sweeps=0))} links cut"
        in caplog.text
    )


def test_handles_oversized_document_and_empty_input(spark):
    rows = [(1, "x" * 3_000_000), (2, "y"), (3, None)]
    assert_balanced_shards(shard_documents(corpus(spark, rows)).collect(), rows, 8)
    assert shard_documents(corpus(spark, [])).count() == 0
