import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, expr, lit, upper

from tests.support import make_df, collect_sorted_tuples
from wardloom.operators.keys import prefilter_by_batch_keys
from wardloom.session import materialize, get_shared_folder
from wardloom.sources import files
from wardloom.sources.tables import Table

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, key=["k"])


def test_append_is_idempotent_per_tag(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a")]), "batch-1")
    replayed_df = table.append(make_df(spark, SCHEMA, [(2, "b")]), "batch-1")
    assert (
        collect_sorted_tuples(replayed_df)
        == collect_sorted_tuples(table.read())
        == [(1, "a")]
    )


def test_existing_keys_are_skipped(spark, table):
    table.insert_new(make_df(spark, SCHEMA, [(1, "a")]))
    assert collect_sorted_tuples(
        table.insert_new(make_df(spark, SCHEMA, [(1, "b"), (2, "c")]))
    ) == [(2, "c")]
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "c")]


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn(
                "v", expr("if(k = 2, raise_error('stopped'), 'new')")
            )
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    table.replace(table.read().where("k = 2"))
    assert collect_sorted_tuples(table.read()) == [(2, "b")]


def test_update_preserves_concurrent_appends(spark, table):
    def transform_with_concurrent_append(df):
        Table(spark, table.path, SCHEMA).append(make_df(spark, SCHEMA, [(2, "b")]))
        return df.withColumn("v", upper("v"))

    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    table.update(transform_with_concurrent_append)
    assert collect_sorted_tuples(table.read()) == [(1, "A"), (2, "b")]


def test_read_returns_latest_upsert_before_and_after_compaction(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    table.upsert(make_df(spark, SCHEMA, [(2, "c"), (3, "d")]))
    assert collect_sorted_tuples(table.upsert(make_df(spark, SCHEMA, [(3, "e")]))) == [
        (3, "e")
    ]
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "c"), (3, "e")]
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "c"), (3, "e")]


def test_deleting_expired_folders_preserves_idempotency_tags(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, "a")]), "batch-1")
    assert table.expired_folders() == []
    table.compact()
    table.append(make_df(spark, SCHEMA, [(2, "b")]))
    (expired_folder,) = table.expired_folders()
    shutil.rmtree(expired_folder)
    reopened = Table(spark, table.path, SCHEMA)
    reopened.append(make_df(spark, SCHEMA, [(1, "a")]), "batch-1")
    assert collect_sorted_tuples(reopened.read()) == [(1, "a"), (2, "b")]


def test_prefilter_pushes_down_keys_for_small_batch(spark, table, capsys):
    table.append(make_df(spark, SCHEMA, [(1, "it's"), (2, "b")]))
    (filtered_df,) = prefilter_by_batch_keys(
        make_df(spark, SCHEMA, [(0, "it's"), (0, "é"), (0, None)]), ["v"], table.read()
    )
    assert collect_sorted_tuples(filtered_df) == [(1, "it's")]
    filtered_df.explain("formatted")
    assert "PushedFilters: [In(v, [" in capsys.readouterr().out


def test_prefilter_pushes_down_key_ranges_for_large_batch(spark, table, capsys):
    table.append(make_df(spark, SCHEMA, [(1, "it's"), (2, "b"), (5000, "it's")]))
    batch_df = spark.range(2000).select(
        col("id").cast("int").alias("k"), lit("it's").alias("v")
    )
    (filtered_df,) = prefilter_by_batch_keys(batch_df, ["v", "k"], table.read())
    assert collect_sorted_tuples(filtered_df, "k") == [(1,)]
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(v,it's)" in plan and "LessThanOrEqual(k,1999)" in plan


def test_table_copy_persists_without_modifying_base(spark, table, tmp_path):
    base_path = str(tmp_path / "base")
    make_df(spark, SCHEMA, [(1, "a")]).write.parquet(base_path)
    table.create(base_path).append(make_df(spark, SCHEMA, [(2, "b")]))
    assert collect_sorted_tuples(Table(spark, table.path, SCHEMA).create().read()) == [
        (1, "a"),
        (2, "b"),
    ]
    table.replace(make_df(spark, SCHEMA, []))
    assert collect_sorted_tuples(table.read()) == []
    assert collect_sorted_tuples(spark.read.parquet(base_path)) == [(1, "a")]


def test_feature_rows_default_to_null_outcome_and_current_time(spark, workspace):
    (row,) = workspace.features.append(
        make_df(spark, "uid string, use_case string", [("1", "malware")])
    ).collect()
    assert row.outcome is None
    assert abs(row.stored_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


def test_control_files_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "a" / "note.json")
    files.write_json(spark, path, {"é": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": 1}


def test_materialize_writes_to_shared_folder(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(get_shared_folder(spark))
        for uri in written_files
    )


def test_cluster_requires_configured_shared_folder():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
