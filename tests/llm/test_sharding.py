from collections import defaultdict
from zlib import crc32

from pyspark.sql.functions import col, lit, when

from tests.compare import get_final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tonearm.llm.queries import balanced_shards
from tonearm.llm.sharding import shard_documents


def check_shard_sizes(rows) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_sample_shards_are_balanced_within_one_document(spark, sample_folder, sample):
    sharded = balanced_shards(spark, sample_folder)
    plan = get_final_plan(sharded)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    rows = sharded.collect()
    texts = {doc_id: text.encode() for doc_id, text in sample.items()}
    expected = [(i, len(text) + 16, crc32(text), "bytes") for i, text in texts.items()]
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(expected)
    sizes = check_shard_sizes(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert max(abs(size - sum(sizes) / 40) for size in sizes) <= max(
        row.size for row in rows
    )


def test_only_hot_duplicate_group_is_split_across_shards(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 9000).cast("string"))
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    rows = shard_documents(docs, 5, tolerance=0.002).collect()
    sizes = check_shard_sizes(rows)
    assert max(abs(size / (sum(sizes) / 5) - 1) for size in sizes) <= 0.002
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]


def test_shards_and_slots_are_ordered_by_skewed_sort_key(spark):
    doc_id = when(col("id") < 5, col("id") * -(2**60)).otherwise(col("id"))
    docs = spark.range(900).select(doc_id.alias("doc_id"), lit("x").alias("text"))
    rows = shard_documents(docs, 3, tolerance=0, order_by=col("doc_id")).collect()
    assert [(row.shard, row.slot) for row in sorted(rows)] == [
        divmod(n, 300) for n in range(900)
    ]


def test_assigns_slot_to_every_edge_case_row(odd, no_documents):
    sharded = shard_documents(odd, 4)
    rows = sharded.collect()
    assert sharded.columns == odd.columns and {row["_key"] for row in rows} == {"extra"}
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert sum(check_shard_sizes(rows)) == sum(
        len((text or "").encode()) + 16 for _, text in EDGE_CASE_ROWS
    )
    assert shard_documents(no_documents, 4).collect() == []
