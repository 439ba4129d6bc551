from collections import Counter
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starforge import Warehouse
from starforge.errors import SchemaMismatchError
from starforge.sources import catalog, scratch, tables
from starforge.sources.tables import create_small_df
from starforge.sources.warehouse import table_name
from tests.support import collect_multiset, jan


def ids(df):
    return sorted(row.id for row in df.collect())


def test_overwriting_table_from_itself_does_not_affect_existing_readers(
    spark, warehouse
):
    table = warehouse.table("silver.numbers")
    assert table.find() is None
    table.replace(spark.range(2))
    old_df = table.read()
    table.replace(old_df.select((F.col("id") + 10).alias("id")))

    assert ids(old_df) == [0, 1]
    assert ids(spark.table(warehouse.catalog_name(table.name))) == [10, 11]
    assert ids(Warehouse(spark, warehouse.location).table(table.name).read()) == [
        10,
        11,
    ]


def test_partial_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("silver.numbers")
    table.replace(spark.range(2))
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=4).select(failing_expr.alias("id"))
        )

    assert ids(table.read()) == [0, 1]


def test_concurrent_write_fails_instead_of_overwriting_earlier_commit(spark, warehouse):
    table = warehouse.table("silver.numbers")
    staged = table.stage(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        table.publish(staged)
    assert ids(table.read()) == [0, 1]


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("silver.things")
    table.append(create_small_df(spark, [(1, "a", "b")], "id int, x string, y string"))
    table.append(create_small_df(spark, [("c", 2)], "y string, id int"))
    with pytest.raises(SchemaMismatchError, match="z"):
        table.append(create_small_df(spark, [(3, "d")], "id int, z string"))

    expected = Counter([(1, "a", "b"), (2, None, "c")])
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.table(table.expose()))
        == expected
    )


def test_partition_overwrite_preserves_other_partitions_and_metadata(spark, warehouse):
    table = warehouse.table("landing.days")
    schema = "day date, id int"
    table.replace(create_small_df(spark, [], schema), "day", marks={"source": "test"})
    catalog_name = table.expose()
    assert ids(table.read()) == ids(spark.table(catalog_name)) == []
    table.replace_partitions(
        create_small_df(spark, [(jan(n), n) for n in (1, 2, 3)], schema), "day"
    )
    table.replace_partitions(create_small_df(spark, [(jan(2), 20)], schema), "day")
    table.replace_partitions(create_small_df(spark, [], schema), "day", [jan(3)])

    assert table.read().columns == ["day", "id"]
    assert ids(table.read()) == ids(spark.table(catalog_name)) == [1, 20]
    assert table.mark("source") == "test"


def test_catalog_reflects_schema_changes(spark, warehouse):
    table = warehouse.table("silver.things")
    table.replace(spark.range(1))
    table.replace(spark.range(1).withColumn("Shown Name", F.lit("x")))
    assert spark.table(warehouse.catalog_name(table.name)).columns == [
        "id",
        "Shown Name",
    ]


def test_warehouse_location_can_contain_spaces(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "my films é", "spaced_").table("silver.numbers")
    for count in (1, 2):
        table.replace(spark.range(count))
        assert spark.table("spaced_silver.numbers").count() == count
    table.append(spark.range(1))
    assert ids(table.read()) == ids(spark.table("spaced_silver.numbers")) == [0, 0, 1]


def test_configured_table_names_cannot_cause_path_traversal(warehouse):
    relative_path = warehouse.path("bronze.../../elsewhere").removeprefix(
        warehouse.location
    )
    assert relative_path.count("/") == 2 and "." not in relative_path


def test_distinct_table_names_have_distinct_paths_and_catalog_names(warehouse):
    parts = [
        ("a", "b_c"),
        ("a", "B_C"),
        ("a", "b c"),
        ("a", "b.c"),
        ("a.b", "c"),
        ("A", "b_c"),
    ]
    parts += [
        ("a", name) for name in (catalog.identifier("B_C"), "", "x", "_b", "b" * 300)
    ]
    names = [table_name(*pair) for pair in parts]
    for resolve in (warehouse.path, warehouse.catalog_name):
        assert len({resolve(name).lower() for name in names}) == len(names)


def test_reading_log_since_date_prunes_earlier_files(spark, warehouse):
    log = warehouse.log("main.events", "id bigint, run_time timestamp_ntz")
    log.append(
        create_small_df(
            spark, [(n, datetime(2026, 1, n)) for n in (1, 2, 3)], log.schema
        )
    )
    log.note([{"id": 10 * n, "run_time": datetime(2026, 1, n, 23)} for n in (1, 2)])
    assert ids(log.read()) == ids(spark.table(log.expose())) == [1, 2, 3, 10, 20]
    assert ids(log.read(since=jan(2))) == [2, 3, 20]
    assert len(log.read(since=jan(2)).inputFiles()) == 3


def test_log_appends_are_visible_through_catalog(spark, warehouse):
    log = warehouse.log("main.events", "id bigint, run_time timestamp_ntz")
    assert ids(log.read()) == []
    for count in (1, 2):
        log.append(spark.range(count - 1, count))
        assert ids(log.read()) == ids(spark.table(warehouse.catalog_name(log.name)))
    assert ids(log.read()) == [0, 1]


def test_csv_report_round_trip_is_lossless(spark, warehouse):
    tokens = [
        "",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "🎬",
        "NULL",
    ]
    values = [None, *map("".join, product(tokens, repeat=3))]
    rows = [(value, i, value) for i, value in enumerate(values)]
    rows += [("first", None, "last"), (None, None, None)]
    report = warehouse.report("texts")
    report.replace(spark.range(1))
    report.replace(
        create_small_df(spark, rows, "first string, n int, last string").repartition(3)
    )

    assert collect_multiset(report.read()) == Counter(rows)
    files = list(Path(report.folder().removeprefix("file:")).glob("*.csv"))
    assert [file.read_text().partition("\n")[0] for file in files] == [
        "first,n,last"
    ] * 3


def test_find_table_returns_none_if_missing_and_raises_if_unreadable(spark, tmp_path):
    assert tables.find_table(spark, tmp_path, "absent") is None
    # Deliberately write invalid Parquet to simulate a corrupt input.
    (tmp_path / "broken.parquet").write_text("not a table")
    with pytest.raises(Exception, match="broken.parquet"):
        tables.find_table(spark, tmp_path, "broken")


def test_buffered_df_keeps_all_rows_beyond_buffer_limit(spark):
    count = 2 * tables.MAX_BUFFERED_ROWS + 1
    assert ids(
        tables.create_buffered_df(spark, zip(range(count)), "id bigint")
    ) == list(range(count))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_input_paths(df):
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    (unscoped_path,) = get_input_paths(
        scratch.materialize(spark.range(1, numPartitions=1))
    )
    with scratch.scratch_scope():
        (scoped_path,) = get_input_paths(
            scratch.materialize(spark.range(1, numPartitions=1))
        )
        assert scoped_path.exists()
    assert unscoped_path.is_relative_to(
        scratch.get_shared_folder(spark).removeprefix("file:")
    )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_drop_materialized_deletes_files(spark):
    df = scratch.materialize(spark.range(1, numPartitions=1))
    (file,) = df.inputFiles()
    scratch.drop_materialized(df)
    assert not Path(file.removeprefix("file:")).exists()
