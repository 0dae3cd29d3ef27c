"""Streams give the batch result however they are cut into batches, stopped and resumed."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tallyloom.operators import joins
from tallyloom.plans.streams import arrivals
from tallyloom.project import Config
from tallyloom.sources import filesystem
from tallyloom.streaming import orders
from tallyloom.streaming.runner import StreamRun, StreamSettings
from tallyloom.streaming.tables import StreamTable
from tests.support import assert_same_rows, query, run_reference_sql

SCHEMA = "key string, value int"


@pytest.mark.parametrize(
    ("plan", "dataset"),
    [
        (arrivals.stream_sales_ingest, "orders"),
        (arrivals.stream_customer_history, "orders"),
        (arrivals.stream_adstock_refresh, "panel"),
        (arrivals.stream_prediction_errors, "predictions"),
    ],
)
def test_a_stream_resumes_after_a_crash_between_write_and_commit(
    spark, data, tmp_path, monkeypatch, plan, dataset
):
    settings = {"streaming": {"max_files_per_batch": 1}}
    inbox = {
        "data_catalog": {
            "datasets": {"arriving": {dataset: {"uri": f"{tmp_path}/inbox"}}}
        }
    }
    config = Config(data, f"{tmp_path}/work", overrides=settings | inbox)
    *early, late = sorted(Path(data, "arriving", f"{dataset}.parquet").iterdir())
    (tmp_path / "inbox").mkdir()
    for file in early:
        shutil.copy(file, tmp_path / "inbox")
    write_json = filesystem.write_json

    def index_then_crash(session, path, document):
        write_json(session, path, document)
        if document.get("last_batch") == 1:
            raise OSError("staged crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        patch.setattr(filesystem, "write_json", index_then_crash)
        patch.delattr(StreamTable, "read")
        plan(spark, config)
    shutil.copy(late, tmp_path / "inbox")
    assert_same_rows(plan(spark, config), run_reference_sql(data, plan.__name__))


def test_a_keyed_table_shows_the_newest_rows_of_its_finished_batches(
    spark, table, tmp_path
):
    stored = StreamTable(
        spark, f"{tmp_path}/rows.parquet", StructType.fromDDL(SCHEMA), ["key"]
    )
    assert stored.read().isEmpty()
    stored.write(table([("a", 1), ("b", 1)], SCHEMA), 0)
    unfinished = tmp_path / "rows.parquet" / "stream_batch=1"
    unfinished.mkdir()
    # A made-up fragment, as a crash might leave behind.
    (unfinished / "part-0.parquet").write_text("PAR1")
    assert dict(stored.read().collect()) == {"a": 1, "b": 1}
    for batch_id, row in [
        (1, ("a", 2)),
        (1, ("a", 2)),
        (2, ("c", 3)),
        (10, ("b", None)),
    ]:
        stored.write(table([row], SCHEMA), batch_id)
    assert sorted(stored.read().collect()) == [("a", 2), ("b", None), ("c", 3)]


def run_second_batch(
    spark, tmp_path, plan, dataset: str, deliveries: list[list[dict]]
) -> list:
    """The rows that a stream writes for its second delivery, after a restart."""
    inbox = tmp_path / "arriving" / f"{dataset}.parquet"
    inbox.mkdir(parents=True)
    for no, rows in enumerate(deliveries):
        pq.write_table(pa.Table.from_pylist(rows), inbox / f"{no}.parquet")
        plan(spark, Config(str(tmp_path), f"{tmp_path}/work"))
    (written,) = tmp_path.glob("work/streams/*/*.parquet/stream_batch=1")
    return sorted(spark.read.parquet(str(written)).collect())


def test_only_the_customers_of_a_batch_are_written(spark, tmp_path):
    lines = [
        [("ann", 5), ("ann", 9), ("bo", 1)],
        [("Ann.", 2), ("ANN", 2), ("ann", 7), (None, 3)],
    ]
    deliveries = [
        [{"customername": name, "ledger_date": f"{day}/1/2022"} for name, day in some]
        for some in lines
    ]
    written = run_second_batch(
        spark, tmp_path, arrivals.stream_customer_history, "orders", deliveries
    )
    assert written == [("ann", 5, date(2022, 1, 2), date(2022, 1, 9), 2, 2)]


def test_a_restated_week_rewrites_just_the_weeks_that_depend_on_it(spark, tmp_path):
    first = [
        ("m", 2, 11, 1.0),
        ("m", 9, 12, None),
        ("m", 16, 13, 4.0),
        ("other", 2, 14, 1.0),
    ]
    second = [("m", 16, 20, 0.0), ("m", 2, 3, 99.0), ("other", 2, 4, 99.0)]
    deliveries = [
        [
            {"market": market, "week_start": date(2022, 1, day), "row_id": no, "tv": tv}
            for market, day, no, tv in some
        ]
        for some in (first, second)
    ]
    written = run_second_batch(
        spark, tmp_path, arrivals.stream_adstock_refresh, "panel", deliveries
    )
    assert [(row.week_start.day, row.row_id, row.radio_adstock) for row in written] == [
        (9, 12, None),
        (16, 20, None),
    ]
    assert [row.tv_adstock for row in written] == pytest.approx([0.5**0.5, 0.5])


def test_lines_are_cleaned_once_for_products_too_many_to_broadcast(
    spark, config, monkeypatch
):
    batches = []

    def lookup(lines, *arguments, **sizes):
        batches.append((lines, lines.is_cached))
        return joins.lookup(lines, *arguments, **sizes)

    monkeypatch.setattr(orders, "lookup", lookup)
    for module in (joins, orders):
        monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        arrivals.stream_sales_ingest(spark, config),
        run_reference_sql(config.data_dir, "stream_sales_ingest"),
    )
    assert batches and all(
        was_cached and not lines.is_cached for lines, was_cached in batches
    )


def test_customers_that_share_an_entry_of_the_state_keep_their_own_histories(
    spark, data, tmp_path
):
    run = StreamRun(spark, str(tmp_path), StreamSettings(max_files_per_batch=1))
    lines = run.files(
        f"{data}/arriving/orders.parquet", "customername string, ledger_date string"
    )
    assert_same_rows(
        orders.track_customers(run, lines, n_shards=2),
        run_reference_sql(data, "stream_customer_history"),
    )
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 2
