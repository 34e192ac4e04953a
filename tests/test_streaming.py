"""Check that streaming results match batch results for any arrival order and after a crash."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlab.plans import streams_sql
from cohortlab.sources import schemas
from cohortlab.streaming import monitoring, people, scoring
from cohortlab.streaming.plumbing import TRIGGER_INTERVAL, BatchTable, UpsertTable
from cohortlab.workspace import setting
from tests.support import assert_matches_sql, read_table_rows

JOBS = {
    "scoring": (schemas.SCORE_REQUESTS, streams_sql.STREAM_SCORE_REQUESTS),
    "traffic": (schemas.SCORE_REQUESTS, streams_sql.STREAM_REQUEST_COUNTS),
    "cleaning": (schemas.PEOPLE, streams_sql.STREAM_CLEAN_PEOPLE),
    "totals": (schemas.PEOPLE, streams_sql.STREAM_COUNTRY_TOTALS),
    "metrics": (schemas.HOLDOUT_PREDICTIONS, streams_sql.STREAM_HOLDOUT_METRICS),
}


def build_streaming_job(
    spark, name: str, data_dir: str, input_dir: str, output_dir: str
):
    countries_path = schemas.COUNTRIES.path(data_dir)
    return {
        "scoring": partial(
            scoring.serve, spark, data_dir, input_dir, output_dir, countries_path
        ),
        "traffic": partial(monitoring.request_counts, spark, input_dir, output_dir),
        "cleaning": partial(people.clean, spark, input_dir, output_dir),
        "totals": partial(
            people.country_totals, spark, input_dir, output_dir, countries_path
        ),
        "metrics": partial(monitoring.daily_metrics, spark, input_dir, output_dir),
    }[name]


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_crash_with_out_of_order_and_duplicate_input(
    spark, small_data, tmp_path, monkeypatch, name
):
    table, sql = JOBS[name]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    rows = read_table_rows(small_data, table.name)
    random.Random(0).shuffle(rows)
    job = build_streaming_job(spark, name, small_data, str(input_dir), output_dir)
    if table is schemas.PEOPLE:
        people.load_or_compute_medians(spark, table.path(small_data), output_dir)

    def write_input_file(file_name: str, records: list[dict]) -> None:
        pq.write_table(
            pa.Table.from_pylist(records, pq.read_schema(table.path(small_data))),
            input_dir / file_name,
        )

    sink_cls = BatchTable if name in ("scoring", "cleaning") else UpsertTable
    original_write = sink_cls.write

    def write_and_crash(self, batch_df, batch_id):
        original_write(self, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    write_input_file("a.parquet", rows[: len(rows) // 3])
    write_input_file("b.parquet", rows[len(rows) // 4 : len(rows) // 2])
    with (
        setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"),
        setting(spark, "spark.sql.shuffle.partitions", "2"),
    ):
        expect_crash = pytest.raises(StreamingQueryException, match="stopped before")
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(sink_cls, "write", write_and_crash)
            job(bytes_per_batch=1)
        write_input_file(
            "c.parquet", rows[len(rows) // 2 :] + rows[:50] + rows[:1] * 500
        )
        assert_matches_sql(job(), sql, small_data)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, small_data, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    job = build_streaming_job(
        spark,
        "traffic",
        small_data,
        schemas.SCORE_REQUESTS.path(small_data),
        str(tmp_path),
    )
    assert job().count() == job().count()
    assert (
        "RocksDB" in Path(tmp_path, "checkpoints/request_counts/offsets/0").read_text()
    )
    assert spark.conf.get(provider_key) == original_provider


def test_running_stream_keeps_output_table_current_and_compact(
    spark, small_data, tmp_path
):
    table, sql = JOBS["totals"]
    output_dir = tmp_path / "output"
    people.load_or_compute_medians(spark, table.path(small_data), str(output_dir))
    input_dir = tmp_path / "inbox"
    source_table = pq.read_table(table.path(small_data))
    input_dir.mkdir()
    pq.write_table(source_table[:100], input_dir / "a.parquet")
    pq.write_table(source_table[50:500], tmp_path / "1.parquet")
    pq.write_table(source_table[400:], tmp_path / "2.parquet")
    job = build_streaming_job(
        spark, "totals", small_data, str(input_dir), str(output_dir)
    )
    people_counts = []
    with setting(spark, TRIGGER_INTERVAL, "100 milliseconds"), ThreadPoolExecutor(
        1
    ) as pool:
        job_future = pool.submit(job)
        while not (spark.streams.active or job_future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for batch_id in (1, 2):
                (input_dir / f"{batch_id}.parquet").hardlink_to(
                    tmp_path / f"{batch_id}.parquet"
                )
                while not (
                    output_dir / f"checkpoints/country_totals/commits/{batch_id}"
                ).exists():
                    query.processAllAvailable()
                totals_df = spark.read.parquet(str(output_dir / "country_totals"))
                people_counts += totals_df.groupBy().sum("n_people").first()
            assert query.isActive and 400 < people_counts[0] <= 500 < people_counts[1]
            assert_matches_sql(totals_df, sql, small_data)
        finally:
            query.stop()
        assert_matches_sql(job_future.result(), sql, small_data)
    assert len(list(output_dir.glob("checkpoints/country_totals_versions/*"))) == 4
