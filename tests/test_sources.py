"""Tests for the data catalog, reports, artifacts and settings. File contents and credentials are fake."""

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.features.numeric import Ratios
from tallyloom.plans.orders.files import load_order_files
from tallyloom.plans.ratings.exploration import load_ratings_table
from tallyloom.project import Config, Project
from tallyloom.sources.catalog import Catalog, fill_template
from tallyloom.sources.formats import infer_format, read_table, write_table
from tallyloom.sources.scratch import materialize, get_scratch_dir
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_same_rows


def make_catalog(spark, credentials=None, **entry) -> Catalog:
    return Catalog(spark, {"datasets": {"some": {"data": entry}}}, credentials)


def write_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, encoding="utf-8")


@pytest.mark.parametrize("extension", ["csv", "parquet"])
def test_round_trip_preserves_values_and_second_write_overwrites(
    spark, table, tmp_path, extension
):
    strings = [*EDGE_CASE_STRINGS, None, "  padded\t", '"', "#note", "x" * 20_000]
    rows = [(i, text, 0.1 * i, date(2022, 1, 1)) for i, text in enumerate(strings)] + [
        (-1, "a", -math.inf, None)
    ]
    df = table(rows, "id int, text string, x double, day date")
    path = f"{tmp_path}/new/folder/t.{extension}"
    write_table(df.limit(2), path)
    write_table(df, path)
    assert_same_rows(read_table(spark, path, df.schema), df)


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"mine.parquet/notes.txt": "keep", "single.csv": "keep"})
    for name in ("mine.parquet", "single.csv"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), f"{tmp_path}/{name}")
    assert (tmp_path / "mine.parquet/notes.txt").read_text() == "keep"


def test_bucketed_join_avoids_shuffle_and_sort_in_later_session(spark, tmp_path):
    def make_bucketed_catalog(n_buckets: int) -> Catalog:
        entries = {
            name: {"uri": f"{tmp_path}/it's {name}.parquet", "bucket_by": ["id"]}
            for name in ("x", "y")
        }
        datasets = {
            name: entry | {"n_buckets": n_buckets} for name, entry in entries.items()
        }
        return Catalog(spark, {"datasets": datasets})

    make_bucketed_catalog(3).save(
        spark.range(5).selectExpr("id", "'earlier' AS x"), "x"
    )
    make_bucketed_catalog(4).save_all(
        {
            name: spark.range(200).selectExpr("id", f"2 * id AS {name}")
            for name in ("x", "y")
        }
    )
    for registered_table in spark.catalog.listTables("bucketed"):
        spark.sql(f"DROP TABLE bucketed.{registered_table.name}")
    joined_df = (
        make_bucketed_catalog(7)
        .load("x")
        .join(make_bucketed_catalog(7).load("y").hint("merge"), "id")
    )
    assert sorted(joined_df.collect()) == [(i, 2 * i, 2 * i) for i in range(200)]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    with pytest.raises(ValueError, match="has buckets"):
        make_catalog(spark, uri="/x.csv", bucket_by=["id"])


def test_rejects_unknown_dataset_keys_and_extensions(spark):
    with pytest.raises(
        ValueError, match=r"Unknown dataset 'other'; known are \['some/data'\]"
    ):
        make_catalog(spark, uri="/x.csv").load("other")
    with pytest.raises(ValueError, match="Unknown file extension '.xlsx'"):
        make_catalog(spark, uri="/x.xlsx").load("some/data")
    assert infer_format("/a.csv/month=2022.1/") == "csv"


def test_path_templates():
    assert fill_template("/{a}/{b}-{a}.csv", {"a": 1, "b": "*"}) == "/1/*-1.csv"
    with pytest.raises(ValueError, match=r"needs the arguments \['b'\]"):
        fill_template("/{a}/{b}.csv", {"a": 1})
    with pytest.raises(ValueError, match="has no name"):
        fill_template("/{}.csv", {})
    with pytest.warns(UserWarning, match=r"Ignoring the arguments \['c'\]"):
        fill_template("/{a}.csv", {"a": 1, "c": 2})


def test_load_rejects_missing_and_partially_written_datasets(spark, tmp_path):
    catalog = make_catalog(spark, uri=f"{tmp_path}/t.parquet")
    with pytest.raises(FileNotFoundError, match="not stored"):
        catalog.load("some/data")
    (tmp_path / "t.parquet").mkdir()
    pq.write_table(pa.table({"id": [1]}), tmp_path / "t.parquet/part-0.parquet")
    with pytest.raises(FileNotFoundError, match="incomplete"):
        catalog.load("some/data")
    catalog.save(spark.range(3), "some/data")
    assert catalog.load("some/data").count() == 3


def test_delivered_datasets_are_read_only(spark, tmp_path):
    write_files(tmp_path, {"in.csv": "index,n,text\r\n0,1,a\r\n1,2,\r\n"})
    catalog = make_catalog(
        spark, uri=f"{tmp_path}/in.csv", delivered=True, drop=["index"]
    )
    assert catalog.load("some/data").collect() == [(1, "a"), (2, None)]
    with pytest.raises(ValueError, match="can't be saved"):
        catalog.save(spark.range(1), "some/data")


@pytest.mark.parametrize("extension", ["csv", "parquet"])
def test_save_overwrites_only_target_partition(spark, table, tmp_path, extension):
    schema = "n int, month string"
    catalog = make_catalog(
        spark, uri=f"{tmp_path}/t.{extension}/month={{month}}", schema=schema
    )
    catalog.save_partitions(
        table([(1, "01"), (2, "02"), (3, "03")], schema), "some/data"
    )
    catalog.save(table([(20, "02")], schema), "some/data", month="02")
    catalog.save_partitions(table([(30, "03")], schema), "some/data")
    assert sorted(catalog.load("some/data", month="*").collect()) == [
        (1, "01"),
        (20, "02"),
        (30, "03"),
    ]
    assert catalog.load("some/data", month="02").collect() == [(20, "02")]


def test_order_files_align_columns_by_name_and_skip_schema_mismatches(spark, tmp_path):
    header = "Orderno,LedgerDate,Customername,SKU,Quantity,UnitPrice,Sales Person"
    lines = [
        '1,d," Ü, ""x"" ",NA,,-1.5, p ',
        "",
        "too,short",
        "1,2,3,4,5,6,7,8",
        header,
        ",,,,,1e3,",
    ]
    files = {
        "orders/a b+c/[1].csv": "\n".join([header, *lines]),
        "orders/2/turned.csv": "SKU,Orderno,LedgerDate,Customername,Sales Person,UnitPrice,Quantity\ns,2,d,c,p,3,q",
        "orders/2/renamed.csv": header.replace("Quantity", "Qty") + "\n1,2,3,4,5,6,7",
        "orders/2/only_header.csv": header,
        "orders/2/deeper/old.csv": f"{header}\n1,2,3,4,5,6,7",
    }
    write_files(tmp_path, files)
    with pytest.warns(UserWarning, match="renamed.csv"):
        orders_df = load_order_files(spark, str(tmp_path))
    assert orders_df.count() == 4
    assert set(orders_df.collect()) == {
        ("orders/a b+c/[1].csv", "1", "d", ' Ü, "x" ', None, None, -1.5, " p "),
        ("orders/a b+c/[1].csv", *header.split(",")[:5], None, "Sales Person"),
        ("orders/a b+c/[1].csv", *[None] * 7),
        ("orders/2/turned.csv", "2", "d", "c", "s", "q", 3.0, "p"),
    }
    with pytest.raises(ValueError, match="renamed.csv"):
        load_order_files(spark, str(tmp_path), skip=False)


@pytest.mark.parametrize("extension", ["csv", "parquet"])
def test_schema_is_inferred_from_first_file_when_unspecified(
    spark, tmp_path, extension
):
    for name, columns in {
        "a": {"n": [1], "s": ["x"]},
        "b": {"s": ["y"], "n": [2]},
        "c": {"n": [3]},
    }.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        pa.table(columns).to_pandas().to_csv(tmp_path / f"{name}.csv", index=False)
    with pytest.warns(UserWarning, match=f"c.{extension}"):
        df = make_catalog(spark, uri=f"{tmp_path}/*.{extension}", delivered=True).load(
            "some/data", skip=True
        )
    assert sorted(df.drop("file_path").collect()) == [(1, "x"), (2, "y")]


def test_credentials_are_scoped_to_bucket(spark):
    catalog = make_catalog(
        spark,
        {"lake": {"access_key": "made-up", "secret_key": "made-up-too"}},
        uri="/x.csv",
    )
    catalog._sign_in("s3a://example-bucket/t.parquet", "lake")
    assert (
        spark._jsc.hadoopConfiguration().get("fs.s3a.bucket.example-bucket.access.key")
        == "made-up"
    )
    with pytest.raises(ValueError, match="Unknown credential"):
        make_catalog(
            spark, uri="s3a://example-bucket/t.csv", credential_id="lake"
        ).load("some/data")


def test_loading_ratings_table_is_idempotent(spark, config):
    first_load = load_ratings_table(spark, config).toArrow()
    load_ratings_table(spark, config)
    assert_same_rows(spark.sql("SELECT * FROM analytics.tv_ratings"), first_load)


def test_managed_table_is_not_replaced(spark, config):
    spark.range(2).write.saveAsTable("default.owned")
    overrides = {
        "data_catalog": {"datasets": {"raw": {"ratings": {"table": "default.owned"}}}}
    }
    with pytest.raises(ValueError, match="owns its data"):
        Project(spark, Config(config.data_dir, overrides=overrides)).catalog.table(
            "raw/ratings"
        )
    assert spark.table("default.owned").count() == 2


def test_report_is_readable_only_after_all_tables_are_written(spark, config):
    project = Project(spark, config)
    project.write_report(
        "r", {"a": spark.range(2), "b.csv": lambda: spark.range(3)}, {"note": 1}
    )
    report = project.report("r")
    assert (report.names, report.notes, report["b.csv"].count()) == (
        ["a", "b.csv"],
        {"note": 1},
        3,
    )
    with pytest.raises(ZeroDivisionError):
        project.write_report("r", {"a": spark.range(5), "b.csv": lambda: 1 / 0})
    with pytest.raises(FileNotFoundError, match="incomplete"):
        project.report("r")


def test_loads_latest_artifact_version(spark, config):
    artifact = Project(spark, config).artifact("ratios")
    with pytest.raises(FileNotFoundError):
        artifact.load(Ratios)
    for name in ("old", "new"):
        artifact.save(Ratios({name: ["a", "b"]}))
    assert artifact.load(Ratios).ratios == {"new": ["a", "b"]}


def test_materialize_writes_to_shared_scratch_dir(spark):
    assert all(
        get_scratch_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_user_settings_override_packaged_defaults(tmp_path):
    write_files(
        tmp_path,
        {
            "marketing_mix.yml": "run_name: ${work_dir}/x\nroles: {group: region, time: day}"
        },
    )
    config = Config(
        "/in", "/out/", str(tmp_path), {"marketing_mix": {"roles": {"time": "month"}}}
    )
    settings = config.section("marketing_mix")
    assert settings["run_name"] == "/out/x"
    assert [settings["roles"][role] for role in ("group", "time", "target")] == [
        "region",
        "month",
        "pos_qty",
    ]
    with pytest.raises(ValueError, match="unknown variable 'home'"):
        Config("/in", "/out", overrides={"views": {"path": "${home}"}}).section("views")
