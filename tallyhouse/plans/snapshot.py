"""Incrementally merge customer file loads into the stored SCD Type 2 customer history."""

from collections.abc import Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.dimensions import CUSTOMER_HISTORY
from tallyhouse.models.lineage import CUSTOMER_SNAPSHOT
from tallyhouse.models.staging import Staging
from tallyhouse.plans.ledger import LoadLedger, LoadRefused
from tallyhouse.session import materialize
from tallyhouse.sources.store import Replace, TableStore, Upsert


def merge_customer_loads(
    store: TableStore, records: DataFrame, commit_together: bool = False
) -> list[datetime]:
    """Merge pending loads in ``records`` into the history, oldest first; return their timestamps.

    Each load is committed separately unless ``commit_together`` is set. A load with null or
    conflicting customer ids raises ``LoadRefused`` after the earlier loads are committed.
    """
    ledger = LoadLedger(store, CUSTOMER_SNAPSHOT, "valid_from")
    invalid_key_counts = dict(
        CUSTOMER_HISTORY.loads(ledger.pending_rows(records)).collect()
    )
    pending = ledger.in_order(invalid_key_counts)
    valid_times = list(
        takewhile(lambda load_time: not invalid_key_counts[load_time], pending)
    )

    batches = (
        [valid_times]
        if commit_together and valid_times
        else [[load_time] for load_time in valid_times]
    )
    if batches and not store.has(CUSTOMER_SNAPSHOT):
        load_times = batches.pop(0)
        versions = CUSTOMER_HISTORY.versions(
            ledger.rows_of(records, load_times[0], load_times[-1])
        )
        store.commit(
            Replace(CUSTOMER_SNAPSHOT, versions), state=ledger.after(*load_times)
        )
    if batches:
        _merge_incremental_loads(ledger, records, batches)

    if len(valid_times) < len(pending):
        rejected_time = pending[len(valid_times)]
        raise LoadRefused(
            f"the load of {rejected_time} has {invalid_key_counts[rejected_time]} null or contradicting customer ids"
        )
    if not store.has(CUSTOMER_SNAPSHOT):
        store.commit(Replace(CUSTOMER_SNAPSHOT, CUSTOMER_HISTORY.versions(records)))
    return valid_times


def customer_snapshot_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all pending loads into the stored SCD Type 2 customer history and return it."""
    store = TableStore(spark, target)
    merge_customer_loads(store, Staging(spark, data_dir).customer_records())
    return store.read(CUSTOMER_SNAPSHOT)


def _merge_incremental_loads(
    ledger: LoadLedger, records: DataFrame, batches: Sequence[Sequence[datetime]]
) -> None:
    """Upsert each batch of loads in its own commit, reading the history only once."""
    store = ledger.store
    loads = ledger.rows_of(records, batches[0][0], batches[-1][-1])
    history = store.read(CUSTOMER_SNAPSHOT)
    affected = materialize(CUSTOMER_HISTORY.affected_versions(history, loads))
    for load_times in batches:
        versions = CUSTOMER_HISTORY.written_between(
            affected, load_times[0], load_times[-1]
        )
        store.commit(
            Upsert(CUSTOMER_SNAPSHOT, versions, key=["customer_id", "valid_from"]),
            state=ledger.after(*load_times),
        )
