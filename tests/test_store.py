from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_single_partition_df
from tallyhouse.session import spooled
from tallyhouse.sources import store as store_module
from tallyhouse.sources.folders import Folder, create_scratch_folder
from tallyhouse.sources.store import Append, Replace, TableStore, Upsert
from tests.support import crashing, get_query_plan


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from tokens such as "1a" (key 1, value "a")."""
    schema = "k int, v string"
    return lambda text: create_single_partition_df(
        spark, [(int(k), v) for k, v in text.split()], schema
    )


def format_rows(df) -> str:
    return " ".join(sorted(f"{row.k}{row.v}" for row in df.collect()))


def test_replace_does_not_affect_existing_readers(store, rows):
    snapshot_df = store.replace("t", rows("1a"))
    store.replace("t", snapshot_df.union(rows("2b")))
    assert (format_rows(snapshot_df), format_rows(store.read("t"))) == ("1a", "1a 2b")


def test_tables_and_state_are_visible_to_other_store_instances(spark, store, rows):
    existing_store = TableStore(spark, store.root)
    store.commit(Append("t", rows("1a")), state={"step": 1, "kept": True})
    store.commit(Append("t", rows("1a 2b").select("v", "k")), state={"step": 2})
    for other_store in (existing_store, TableStore(spark, store.root)):
        assert format_rows(other_store.read("t")) == "1a 1a 2b"
        assert (other_store.state("step"), other_store.state("kept")) == (2, True)


def test_failed_write_rolls_back_entire_commit(spark, store, rows):
    store.replace("t", rows("1a"))
    failing_df = spark.range(1).selectExpr("int(raise_error('unwritable')) AS k")
    with pytest.raises(Exception, match="unwritable"):
        store.commit(
            Replace("t", rows("2b")), Replace("u", failing_df), state={"step": 1}
        )
    assert (store.tables(), format_rows(store.read("t")), store.state("step")) == (
        ["t"],
        "1a",
        None,
    )


def test_uncommitted_files_are_ignored_and_listed_as_unused(store, rows):
    store.replace("t", rows("1a"))
    with crashing(lambda state: True):
        store.commit(Append("t", rows("2b")))
    assert format_rows(store.read("t")) == "1a"
    (unused_dir,) = store.unused_folders()
    assert Path(unused_dir).is_dir() and unused_dir != store.location("t")


def test_upserts_replace_by_key_before_and_after_compaction(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    for updates, expected in [
        ("1a 1b 2c", "1a 1b 2c"),
        ("1d 3e", "1d 2c 3e"),
        ("3f 3g", "1d 2c 3f 3g"),
        ("2h", "1d 2h 3f 3g"),
    ]:
        store.commit(Upsert("t", rows(updates), ["k"]))
        assert format_rows(store.read("t")) == expected
    assert format_rows(store.spark.read.parquet(store.location("t"))) == "1d 2h 3f 3g"


def test_compaction_preserves_rows_and_state(store, rows):
    for step, text in enumerate(["1a", "1a 2b"]):
        store.commit(Append("t", rows(text)), state={"step": step})
    store.compact("t")
    assert format_rows(store.spark.read.parquet(store.location("t"))) == "1a 1a 2b"
    assert store.state("step") == 1


def test_partitioned_table_preserves_schema_and_partitioning(store, rows):
    df = rows("1a 2b 3c").withColumn("k", F.nullif("k", F.lit(3)))
    store.commit(Replace("t", df, ["k"], partitioned=True))
    assert store.read("t").dtypes == df.dtypes
    assert "PartitionFilters: [isnotnull(k" in get_query_plan(
        store.read("t").filter("k = 1")
    )
    with pytest.raises(ValueError, match="partitioned"):
        store.commit(Append("t", df))

    store.commit(Upsert("t", rows("2d"), ["k"]))
    store.compact("t")
    assert format_rows(store.read("t")) == "1a 2d Nonec"
    assert (Path(store.location("t")) / "k=2").is_dir()


def test_rejects_writes_that_would_corrupt_table(store, rows):
    store.replace("t", rows("1a"))
    store.commit(Upsert("t", rows("1b"), ["k"]))
    for writes in (
        [Upsert("t", rows("1c").drop("v"), ["k"])],
        [Upsert("t", rows("1c"), ["v"])],
        [Append("t", rows("1c"))],
        [Replace("t", rows("1c")), Replace("t", rows("1d"))],
    ):
        with pytest.raises(ValueError):
            store.commit(*writes)
    assert format_rows(store.read("t")) == "1b"


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "größe")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "other")
    assert folder.read_text("note") == "größe"


def test_scratch_folders_are_unique(spark):
    assert create_scratch_folder(spark) != create_scratch_folder(spark)


def test_spooled_deletes_only_its_own_files_on_exit(spark, rows):
    other_scratch_dir = Path(create_scratch_folder(spark))
    with spooled(rows("1a 2b")) as spooled_df:
        files = [Path(urlparse(uri).path) for uri in spooled_df.inputFiles()]
        assert format_rows(spooled_df) == "1a 2b" and all(map(Path.exists, files))
    assert other_scratch_dir.is_dir() and not any(map(Path.exists, files))


def test_scratch_folder_requires_shared_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
