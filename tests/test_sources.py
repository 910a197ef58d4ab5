"""Tests for snapshots, scratch space, JSON documents, feed files and the JDBC reader."""

import json
from collections import Counter
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id

from tests.support import (
    assert_rows_equal,
    write_export,
    create_df,
    local_path,
    collect_sorted_rows,
    run_concurrently,
)
from tillhouse.jobs import JOBS
from tillhouse.plans.bookkeeping import get_max_ids
from tillhouse.plans.store.copying import SchemaMismatch, conform_to_schema
from tillhouse.scratch import materialize, scratch_scope, get_checkpoint_folder
from tillhouse.session import using_settings
from tillhouse.sources import snapshots
from tillhouse.sources.database import Database
from tillhouse.sources.documents import read_list_document, write_list_document
from tillhouse.sources.snapshots import (
    open_draft,
    publish,
    read_published,
    read_snapshot,
)
from tillhouse.sources.uploads import read_folder_uploads


def test_multi_table_publish_is_atomic(spark, tmp_path):
    target = str(tmp_path)
    publish(target, left=spark.range(1), right=spark.range(1))
    failing_df = spark.range(2).select(
        raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(PySparkException):
        publish(target, left=spark.range(2), right=failing_df)
    assert read_published(spark, target)["left"].count() == 1

    publish(target, left=spark.range(3))
    latest = read_published(spark, target)
    assert (latest.version, latest["left"].count(), latest["right"].count()) == (
        2,
        3,
        1,
    )
    assert read_published(spark, target, version=1)["left"].count() == 1


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = open_draft(spark, str(tmp_path))
    second = open_draft(spark, str(tmp_path))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'ledger'"):
        read_snapshot(spark, str(tmp_path))["ledger"]


def test_rows_outside_overwritten_partitions_are_rejected(spark, tmp_path):
    draft = open_draft(spark, str(tmp_path))
    with pytest.raises(ValueError, match="outside the given periods"):
        draft.write_periods(
            "numbers", spark.range(2), col("id").cast("string"), only=["0"]
        )


def test_appends_are_compacted_and_preserve_earlier_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MERGE_EVERY", 2)
    for number in range(9):
        draft = open_draft(spark, str(tmp_path))
        assert_rows_equal(
            draft.append(numbers=spark.range(number, number + 1))["numbers"],
            [(number,)],
        )
        latest = draft.commit()
    assert len(latest.tables["numbers"].folders) == 2
    assert_rows_equal(latest["numbers"], [(number,) for number in range(9)])
    assert read_published(spark, str(tmp_path), version=4)["numbers"].count() == 4


def test_max_ids_reflect_table_overwrites(spark, tmp_path):
    draft = open_draft(spark, str(tmp_path))
    for id_range, max_id in (((0, 10), 9), ((0, 20), 19), ((-5, -2), -3), ((0, 0), 0)):
        draft.write(numbers=spark.range(*id_range))
        assert get_max_ids(draft, "numbers") == [max_id]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert inner_path.is_relative_to(local_path(get_checkpoint_folder(spark)))
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_overlapping_settings_contexts_do_not_block_and_restore_config(spark):
    session = spark.newSession()
    key = "spark.sql.variant.allowDuplicateKeys"
    first, second = (using_settings(session, {key: "true"}) for _ in range(2))
    first.__enter__()
    run_concurrently(lambda context: context.__enter__(), [second])
    first.__exit__(None, None, None)
    assert session.conf.get(key) == "true"
    second.__exit__(None, None, None)
    assert session.conf.get(key, None) is None


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("copies", [0, 400])
def test_documents_round_trip_across_partitions(skewed, tmp_path, copies):
    names = ["", '"', "\\", "a\tb", "\r\n", " ", "🌿", "]}", ", x", "null"] * copies
    skewed.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    input_df = create_df(
        skewed, list(enumerate(names, 1)), "position long, name string"
    )
    path = tmp_path / "names.json"
    write_list_document(input_df, col("name"), col("position"), "names", str(path))
    assert json.loads(path.read_bytes()) == {"names": names}
    loaded_df = read_list_document(skewed, str(path), "string", numbered=True)
    assert_rows_equal(
        loaded_df.select("position", "element"), list(enumerate(names, 1))
    )


def test_each_file_in_folder_is_read_as_one_feed(spark, tmp_path):
    files = {
        "a first.csv": "Décor,Vase,3\r\n",
        "b empty.csv": "",
        "c 100%.csv": "A,🌿,1",
    }
    (tmp_path / "feeds").mkdir()
    for name, content in files.items():
        (tmp_path / "feeds" / name).write_bytes(content.encode())
    target = str(tmp_path / "target")
    lines_df = JOBS["catalog_feed_lines"](
        spark, target=target, feed_folder=str(tmp_path / "feeds")
    )
    assert_rows_equal(
        lines_df.select("feed_id", "line_no", "line", "problem"),
        [
            (1, 0, "Décor,Vase,3\r", None),
            (1, 1, "", "field_count"),
            (2, 0, "", "field_count"),
            (3, 0, "A,🌿,1", None),
        ],
    )
    assert read_published(spark, target)["faulty_feed_lines"].count() == 2


@pytest.mark.parametrize("allow_final_newline", [False, True])
def test_split_reads_match_whole_file_reads(skewed, tmp_path, allow_final_newline):
    long_text = "\n".join(
        f"Décor,Vase {number},3\r" * (number % 4) for number in range(2000)
    )
    texts = ["", "\n", "\n\n", "a", "a\r", "a\n", long_text, long_text + "\n"]
    # The last file intentionally contains invalid UTF-8.
    contents = [
        *((bom + text).encode() for text in texts for bom in ("", "\ufeff")),
        b"a\xffb\n",
    ]
    expected = []
    for feed_id, content in enumerate(contents, 1):
        (tmp_path / f"{feed_id:02d} a+b%20.csv").write_bytes(content)
        text = content.decode(errors="replace").removesuffix(
            "\n" if allow_final_newline else ""
        )
        expected += [(feed_id, *line) for line in enumerate(text.split("\n"))]
    skewed.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    assert_rows_equal(
        read_folder_uploads(skewed, str(tmp_path), allow_final_newline).lines, expected
    )


def test_folder_import_uses_filename_order_and_is_idempotent(spark, tmp_path):
    files = {
        "1.csv": "Home,Vase,3",
        "2.csv": "Home,Bowl,1\nHome,VASE,2",
        "3.csv": "HOME,Bowl,4",
    }
    folder = tmp_path / "feeds"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(content)
    source = write_export(tmp_path / "source")
    store = str(tmp_path / "store")
    validation_df = JOBS["catalog_validation"](spark, source, feed_folder=str(folder))
    assert validation_df.filter("accepted").count() == 3

    JOBS["catalog_import"](spark, source, store, feed_folder=str(folder))
    rejected_df = read_snapshot(spark, store)["rejected_files"].select(
        "file_name", "message"
    )
    assert_rows_equal(rejected_df, [("2.csv", "Product VASE already exists.")])
    rerun_df = JOBS["catalog_import"](spark, store, store, feed_folder=str(folder))
    assert_rows_equal(
        rerun_df.select("id", "name", "price"), [(1, "Vase", 3), (2, "Bowl", 4)]
    )


@pytest.mark.parametrize(
    "job", ["catalog_feed_lines", "catalog_validation", "catalog_import"]
)
def test_subfolders_are_ignored_and_hidden_files_are_rejected(spark, tmp_path, job):
    folder = tmp_path / "feeds"
    source = write_export(tmp_path / "source")
    for name in ("done", "day=1", "empty"):
        (folder / name).mkdir(parents=True)
    for name in ("a.csv", "done/a.csv", "day=1/b.csv"):
        (folder / name).write_text(f"Home,{name},3")
    assert JOBS[job](spark, source, feed_folder=str(folder)).count() == 1

    for name in ("_b.csv", ".c.csv"):
        (folder / name).write_text("Home,Bowl,1")
    with pytest.raises(ValueError, match=r"'\.c\.csv', '_b\.csv'"):
        JOBS[job](spark, source, feed_folder=str(folder))


def test_superseded_paths_are_referenced_only_by_earlier_versions(spark, tmp_path):
    def commit_version(numbers: range, only=None) -> set[str]:
        draft = open_draft(spark, str(tmp_path))
        df = spark.range(numbers.start, numbers.stop)
        draft.write(whole=df)
        draft.write_periods("filed", df, col("id").cast("string"), only)
        return {
            path
            for table in draft.commit().tables.values()
            for path in table.folders.values()
        }

    v1_paths = commit_version(range(2))
    v2_paths = commit_version(range(1, 2), only=["1"])
    assert len(v1_paths - v2_paths) == 2
    assert (
        set(snapshots.list_superseded_paths(spark, str(tmp_path)))
        == v1_paths - v2_paths
    )


def test_schema_mismatch_is_rejected(spark):
    invalid_df = create_df(
        spark, [("1", Decimal(1), 1)], "id string, price decimal(9,2), extra int"
    )
    error_pattern = "unexpected column extra.*id is string.*missing column"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        conform_to_schema("products", invalid_df)


def test_database_snapshot_is_self_contained_and_idempotent(spark, tmp_path):
    source = write_export(tmp_path / "source", products=[(1, "Lamp", Decimal(1))])
    target = tmp_path / "copy"
    first, second = (
        collect_sorted_rows(JOBS["database_snapshot"](spark, source, str(target)))
        for _ in "12"
    )
    assert first == second
    files = read_snapshot(spark, str(target))["products"].inputFiles()
    assert all(local_path(file).is_relative_to(target) for file in files)


SPARSE_IDS = [-(2**62), *range(1, 200), 10**12, 10**12 + 1, 2**62]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    """Create the operational schema in Derby, which ships with Spark and runs in-process."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:shop"
    order = "(7, 'COMPLETE', 179.0, '2025-03-09 02:30:00', 'a@b.example', '')"
    # The password is a dummy test value.
    user = "(3, 'a@b.example', 'made-up-secret', 'Ann', 'Lee', 'courier')"
    tables = {
        "products (id INT, name VARCHAR(45), price REAL)": "(1, 'Crème 🌿', 27.34), (2, '', 0.07)",
        "users (id INT, email VARCHAR(256), password VARCHAR(256), forename VARCHAR(256),"
        " surname VARCHAR(256), user_type VARCHAR(10))": user,
        "categories (id INT, name VARCHAR(25))": None,
        "category_product (id INT, product INT, category INT)": "(1, 2, 3)",
        "orders (id BIGINT, status VARCHAR(15), price DOUBLE, time TIMESTAMP, email VARCHAR(256),"
        " contract VARCHAR(256))": order,
        "order_product (id BIGINT, quantity INT, productId INT, orderId INT)": ", ".join(
            f"({line_id}, 2, 1, 7)" for line_id in SPARSE_IDS
        ),
    }
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for table, rows in tables.items():
            connection.createStatement().execute(f"CREATE TABLE {table}")
            if rows:
                connection.createStatement().execute(
                    f"INSERT INTO {table.split()[0]} VALUES {rows}"
                )
    return Database(url, connections=4)


def test_sparse_ids_are_read_in_balanced_partitions(spark, database):
    lines_df = database.read(spark, "order_product")
    assert_rows_equal(lines_df.select("id"), [(line_id,) for line_id in SPARSE_IDS])
    partition_sizes = Counter(
        collect_sorted_rows(lines_df.select(spark_partition_id()))
    )
    assert len(partition_sizes) == 4
    assert max(partition_sizes.values()) < len(SPARSE_IDS) / 3


def test_slices_scale_with_row_count_within_connection_limit(spark, database):
    small_slice_db = replace(database, connections=2, rows_per_slice=20)
    assert len(small_slice_db.slices(spark, "order_product")) >= len(SPARSE_IDS) // 20
    lines_df = small_slice_db.read(spark, "order_product")
    assert_rows_equal(lines_df.select("id"), [(line_id,) for line_id in SPARSE_IDS])
    assert len(set(collect_sorted_rows(lines_df.select(spark_partition_id())))) == 2
    assert (
        Database("jdbc:mysql://db.example/shop").options()["useCursorFetch"] == "true"
    )


def test_reports_run_on_database_snapshot(skewed, database, tmp_path):
    totals_df = JOBS["database_snapshot"](
        skewed, target=str(tmp_path), database=database
    )
    count = len(SPARSE_IDS)
    key_sum = sum(SPARSE_IDS) + 8 * count
    assert_rows_equal(
        totals_df,
        [
            ("products", 2, 1, 2, 3, Decimal("27.41"), 7, None),
            ("categories", 0, None, None, 0, 0, 0, None),
            ("category_product", 1, 1, 1, 6, 0, 0, None),
            ("shop_orders", 1, 7, 7, 7, 179, 19, datetime(2025, 3, 9, 2, 30)),
            ("order_product", count, -(2**62), 2**62, key_sum, 2 * count, 0, None),
        ],
    )
    assert_rows_equal(
        JOBS["product_statistics"](skewed, str(tmp_path)), [("Crème 🌿", 2 * count, 0)]
    )


def test_users_are_copied_without_their_passwords(spark, database, tmp_path):
    target = str(tmp_path / "copy")
    # The default table name is a reserved word in Derby.
    user_db = replace(database, tables={"shop_users": "users"})
    JOBS["database_snapshot"](
        spark, write_export(tmp_path / "source"), target, user_database=user_db
    )
    files = read_snapshot(spark, target)["shop_users"].inputFiles()
    assert_rows_equal(
        spark.read.parquet(*files), [(3, "a@b.example", "Ann", "Lee", "courier")]
    )
