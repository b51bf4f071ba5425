"""Table writes modify only the targeted data and can recover from a mid-write crash."""

import re
from pathlib import Path

import pytest

from roadstead import MissingDatasetError, ValidationError
from roadstead.frames import create_small_df
from roadstead.schemas import BIGINT, STRING, struct
from roadstead.sources.tables import Table
from tests.comparing import list_parquet_files

SCHEMA = struct(id=BIGINT, part=STRING, text=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, [dict(zip(SCHEMA.names, v)) for v in values], SCHEMA
    )


@pytest.fixture
def table(warehouse, rows):
    seeded_table = warehouse.table("things", SCHEMA, "part")
    seeded_table.overwrite(
        rows((1, "007", "one"), (2, "007", "two"), (3, "a/b:c*", "three"))
    )
    return seeded_table


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_reading_missing_table_raises_unless_missing_ok(warehouse):
    missing_table = warehouse.table("absent", SCHEMA)
    with pytest.raises(MissingDatasetError, match="absent"):
        missing_table.read()
    assert missing_table.read(missing_ok=True).collect() == []


def test_overwrite_rejects_schema_mismatch_without_data_loss(table, rows):
    with pytest.raises(ValidationError, match="text should be string but is absent"):
        table.overwrite(rows((9, "x", "nine")).drop("text"))
    assert len(read_sorted_rows(table)) == 3


def test_failed_overwrite_is_not_read_as_empty_table(spark, table):
    bad_df = spark.range(2).selectExpr(
        "id", "'x' AS part", "string(raise_error('lost')) AS text"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(bad_df)
    with pytest.raises(MissingDatasetError):
        table.read()


def test_validate_files_detects_missing_column(warehouse, table):
    table.validate_files()
    with pytest.raises(ValidationError, match="extra"):
        warehouse.table("things", struct(SCHEMA, extra=STRING), "part").validate_files()


def test_string_partition_values_round_trip_and_support_pruning(table, rows, capsys):
    table.upsert(rows((4, "", "blank")), ["id"])
    blank_df = table.read().filter("part = ''")
    assert [row["text"] for row in blank_df.collect()] == ["blank"]
    blank_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*part", capsys.readouterr().out)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    other_partition = Path(table.path) / "part=a%2Fb%3Ac%2A"
    files_before = list_parquet_files(other_partition)
    table.upsert(rows((2, "007", "new"), (4, "007", "four")), ["id"])
    assert [text for _, _, text in read_sorted_rows(table)] == [
        "one",
        "new",
        "three",
        "four",
    ]
    assert files_before and list_parquet_files(other_partition) == files_before


def test_upsert_removes_moved_row_from_old_partition(table, rows):
    table.upsert(
        rows((3, "007", "moved")), ["id"], outdated=table.read().filter("id = 3")
    )
    assert read_sorted_rows(table) == [
        (1, "007", "one"),
        (2, "007", "two"),
        (3, "007", "moved"),
    ]


@pytest.fixture
def crashed(table, rows, monkeypatch):
    """The table after an upsert failed between deleting a partition and swapping in the new one."""

    def delete_partition_and_fail(*_, **__):
        for file in list_parquet_files(Path(table.path) / "part=007"):
            file.unlink()
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_swap_in", delete_partition_and_fail)
        table.upsert(rows((2, "007", "new")), ["id"], change_id="first")
    return table


def test_recover_completes_upsert_interrupted_during_partition_swap(crashed):
    assert not crashed.has_applied("first")
    crashed.recover()
    assert crashed.has_applied("first")
    assert [text for _, _, text in read_sorted_rows(crashed)] == ["one", "new", "three"]


def test_recovering_interrupted_upsert_does_not_revert_later_write(crashed, rows):
    crashed.replace_partitions(rows((5, "007", "later")))
    crashed.recover()
    assert [text for _, _, text in read_sorted_rows(crashed)] == ["three", "later"]
