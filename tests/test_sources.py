"""Tests for versioned databases, delimited text dumps and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from castline.model import CHATS
from castline.operators.graphs import page_rank
from castline.sources.database import (
    ConcurrentWriteError,
    Database,
    read_tables,
    working_copy,
)
from castline.sources.delimited import read_delimited
from castline.sources.scratch import Workspace, materialize, shared_root
from tests.support import arrow_table, to_multiset, read_stored_rows


def test_transaction_is_invisible_until_committed(spark, target):
    old_snapshot = Database(spark, target).write(
        left=spark.range(1), right=spark.range(1)
    )
    transaction = Database(spark, target).change()
    transaction.append("left", spark.range(2))
    transaction.drop("right")
    assert {
        name: df.count() for name, df in Database(spark, target).tables.items()
    } == {"left": 1, "right": 1}
    transaction.commit()
    assert {
        name: df.count() for name, df in Database(spark, target).tables.items()
    } == {"left": 3}
    assert old_snapshot["left"].count() == old_snapshot["right"].count() == 1


def test_database_opens_latest_version(spark, target):
    database = Database(spark, target)
    for batch_id in range(12):
        database.change("feed", batch_id).commit()
    reopened = Database(spark, target)
    assert reopened.has_applied("feed", 11) and not reopened.has_applied("feed", 12)


def test_conflicting_concurrent_commit_is_rejected(spark, target):
    stale_transaction = Database(spark, target).change()
    stale_transaction.replace("numbers", spark.range(5))
    Database(spark, target).write(numbers=spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_transaction.commit()
    assert read_tables(spark, target)["numbers"].count() == 1


def test_working_copy_does_not_modify_source(spark, awkward_dir, target):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(awkward_dir).iterdir()
    }
    database = working_copy(spark, awkward_dir, target)
    database.write(games=database.tables["games"].limit(1))
    reopened = working_copy(spark, awkward_dir, target).tables
    assert reopened["games"].count() == 1
    assert to_multiset(reopened["users"]) == to_multiset(
        read_stored_rows(awkward_dir, "users")
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(awkward_dir).iterdir()
    } == mtimes_before


def test_working_copy_ignores_source_files_added_later(spark, tmp_path, target):
    partition_dir = tmp_path / "in put" / "games.parquet" / "genre=RPG"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("games", [(1, "first", None)]).drop(["genre"]),
        partition_dir / "a [1] 5%.parquet",
    )
    working_copy(spark, str(tmp_path / "in put"), target)
    pq.write_table(
        arrow_table("games", [(1, "later", None)]).drop(["genre"]),
        partition_dir / "b.parquet",
    )
    assert to_multiset(read_tables(spark, target)["games"]) == to_multiset(
        [(1, "first", "RPG")]
    )


def test_invalid_source_path_does_not_corrupt_target(spark, awkward_dir, target):
    with pytest.raises(KeyError, match="no table games"):
        working_copy(spark, f"{awkward_dir}-typo", target).tables["games"].count()
    assert not working_copy(spark, awkward_dir, target).tables["games"].isEmpty()


def test_catalog_tables_are_cast_to_their_schema_and_copied(spark, target):
    session = spark.newSession()
    session.sql(
        "SELECT 'RPG' AS Genre, 7 AS Game_ID, 'Go' AS Game_Name, 0 AS surplus"
    ).createTempView("games")
    source = read_tables(session, "catalog:")
    assert source["games"].dtypes == [
        ("game_id", "bigint"),
        ("game_name", "string"),
        ("genre", "string"),
    ]

    identity = source.identity("games")
    copy = working_copy(session, "catalog:", target).tables
    session.sql(
        "SELECT 8 AS game_id, 'Chess' AS game_name, 'Strategy' AS genre"
    ).createOrReplaceTempView("games")
    assert list(copy) == ["games"] and to_multiset(copy["games"]) == to_multiset(
        [(7, "Go", "RPG")]
    )
    assert source.identity("games") != identity


def test_read_delimited_parses_copy_format_escapes(spark, tmp_path):
    lines = [
        ("1", "2", r"a\tb\nc\\n", "t"),
        ("2", "2", r"\N", "f"),
        ("3", "2", r"\\N", r"\N"),
        ("4", "2", "", "t"),
    ]
    (tmp_path / "chats.txt").write_text(
        "".join("\t".join(fields) + "\n" for fields in lines)
    )
    expected = [
        (1, 2, "a\tb\nc\\n", True),
        (2, 2, None, False),
        (3, 2, "\\N", None),
        (4, 2, "", True),
    ]
    assert to_multiset(read_delimited(spark, CHATS, str(tmp_path))) == to_multiset(
        expected
    )


def test_read_delimited_rejects_line_with_extra_fields(spark, tmp_path):
    # This synthetic line is deliberately malformed.
    (tmp_path / "chats.txt").write_text("1\t2\trules\tt\tsurplus\n")
    with pytest.raises(PySparkException, match="does not have 4 cells"):
        read_delimited(spark, CHATS, str(tmp_path)).collect()


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = urlparse(shared_root(spark)).path
    assert all(
        urlparse(path).path.startswith(root)
        for path in materialize(spark.range(3)).inputFiles()
    )
    with Workspace() as workspace:
        df = workspace.table(spark.range(3))
        files = [Path(urlparse(path).path) for path in df.inputFiles()]
        assert df.count() == 3 and all(path.is_relative_to(root) for path in files)
    assert not any(path.exists() for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_storage(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_root(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )
    hdfs_session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert shared_root(hdfs_session).startswith("hdfs:///warehouse/")


def test_page_rank_cleans_up_intermediate_tables_and_preserves_session_config(spark):
    def count_scratch_tables():
        return len(list(Path(urlparse(shared_root(spark)).path).glob("*/*")))

    count_before = count_scratch_tables()
    config_before = (spark.conf.getAll, spark.sparkContext.getCheckpointDir())
    page_rank(
        spark.range(4).toDF("node"),
        spark.range(3).selectExpr("id AS source", "id + 1 AS target"),
        6,
        0.85,
    )
    assert count_scratch_tables() - count_before <= 3
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == config_before
