"""Tests for k-d tree sharding: balance, locality, slot assignment and edge cases."""

import zlib

import pandas as pd
import pytest

from cohortlab.llm import queries
from cohortlab.llm.sharding import ShardPlan
from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_table_rows, table


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_grid_into_quadrants_along_widest_dimension(spark):
    grid = [(8 * x + y, f"{x}{y}", x, 100.0 * y) for x in range(8) for y in range(8)]
    docs_df = table(spark, grid, "doc_id long, text string, x int, y double")
    plan = ShardPlan.fit(docs_df, ["x", "y"], target_bytes=50)
    assert plan.n_shards == 4
    for shard, x, y in (
        plan.assign(docs_df, "x", "y").select("shard", "x", "y").collect()
    ):
        assert shard == 2 * (x >= 4) + (y >= 400)


def test_shards_stay_balanced_with_edge_cases_and_skewed_duplicates(
    spark, either_size, tmp_path
):
    rows = [
        (i, generate_text(i, 40), "hot" if i % 2 else f"s{i % 7}", float(i % 3))
        for i in range(300)
    ]
    rows += [(1000 + i, generate_text(0, 40), "hot", 1.0) for i in range(300)]
    rows += [
        (None, None, None, None),
        (7, "", "s1", float("nan")),
        (8, "é", "s1", float("inf")),
    ]
    rows += [
        rows[5],
        (2000, generate_text(5, 40), "other", 2.0),
        (2001, generate_text(1, 200), "hot", 0.0),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string, level double")
    )
    plan = ShardPlan.fit(docs_df, ["source", "level"], n_shards=3)
    sharded_pdf = plan.assign(docs_df, "text").toPandas()

    assert sorted(sharded_pdf["size"]) == sorted(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == [0, 1, 2]
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= 2 * sharded_pdf[
        "size"
    ].max()
    assert (
        sharded_pdf[sharded_pdf["text"] == generate_text(5, 40)]["shard"].nunique() == 1
    )
    assert_contiguous_slots(sharded_pdf)

    plan.write(docs_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(written_df.inputFiles()) == 3
    assert_same_rows(
        collect_rows(written_df.select("doc_id", "text")), [row[:2] for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert ShardPlan.fit(docs_df, ["doc_id"], n_shards=2).assign(docs_df).count() == 0


@pytest.mark.parametrize(
    "size", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_fit_requires_exactly_one_size_option(spark, size):
    with pytest.raises(ValueError, match="exactly one"):
        ShardPlan.fit(documents(spark, []), ["doc_id"], **size)


def test_query_assigns_all_documents_to_16_balanced_shards(spark, medium_data):
    sharded_pdf = (
        queries.kd_tree_shards(spark, medium_data).toPandas().sort_values("doc_id")
    )
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_data, "documents")
    }
    assert list(sharded_pdf["text_crc32"]) == [
        zlib.crc32(texts[i]) for i in sorted(texts)
    ]
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    assert_contiguous_slots(sharded_pdf)
