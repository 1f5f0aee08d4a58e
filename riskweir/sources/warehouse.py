"""A catalog namespace backed by a single folder, and the table layouts the jobs use."""

from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskweir import schemas
from riskweir.sources import files
from riskweir.sources.scratch import scratch_folder
from riskweir.sources.tables import (
    BY_ARRIVAL,
    BY_DATE,
    BY_HOUR,
    SINGLE_PARTITION,
    FolderTable,
    KeyedTable,
    Partitioning,
    plain_name,
    quote_sql_string,
)


class TableLayout(NamedTuple):
    """Storage layout of a table kind. Keyed tables expose the row with the highest `order` per `key`."""

    schema: StructType
    partitioning: Partitioning = SINGLE_PARTITION
    key: tuple[str, ...] = ()
    order: str = ""


TABLE_KINDS = {
    # Populated from the fraud feed.
    "scored_events": TableLayout(schemas.SCORED_ROW, BY_DATE),
    "accepted_events": TableLayout(schemas.DECODED_EVENT),
    "event_features": TableLayout(schemas.EVENT_FEATURES),
    "message_features": TableLayout(schemas.MESSAGE_FEATURES),
    "hourly_risk": TableLayout(
        schemas.HOURLY_RISK, key=("hour_start_ms", "band"), order="n_events"
    ),
    "user_risk": TableLayout(schemas.USER_RISK, key=("user_id",), order="n_events"),
    # Populated from the payment feed.
    "payments": TableLayout(schemas.PAYMENT, BY_DATE),
    "first_payments": TableLayout(
        schemas.DEDUPLICATED_PAYMENT,
        key=("id",),
        order="-unix_micros(arrived_at), ~message_id",
    ),
    "current_payments": TableLayout(
        schemas.PAYMENT_REVISION, key=("id",), order="timestamp, arrived_at, message_id"
    ),
    "payment_reviews": TableLayout(
        schemas.PAYMENT_REVIEW, key=("message_id",), order="n_alerts"
    ),
    "ingest_progress": TableLayout(schemas.BATCH_PROGRESS),
    # Streaming state persisted across micro-batches.
    "held_messages": TableLayout(schemas.BUFFERED_MESSAGE, BY_ARRIVAL),
    "user_history": TableLayout(schemas.USER_HISTORY, BY_HOUR),
    "user_hours": TableLayout(schemas.USER_HOUR, BY_HOUR),
    "alerts": TableLayout(schemas.ALERT, BY_DATE),
    "watched_payments": TableLayout(schemas.MONITORED_PAYMENT, BY_DATE),
    # Quarantined rows.
    "quarantined_messages": TableLayout(schemas.QUARANTINED_MESSAGE),
    "quarantined_events": TableLayout(schemas.QUARANTINED_EVENT),
    "unmerged_payments": TableLayout(schemas.UNMERGED_PAYMENT),
}

# Prefix of the empty marker folder that records a table's kind.
_KIND_MARKER = "_kind_"


class Warehouse:
    """A catalog namespace, created if missing, whose tables are stored under one folder."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = plain_name(namespace)
        self.location = files.qualify_uri(spark, location)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quote_sql_string(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if files.qualify_uri(spark, catalog_location) != self.location:
            raise ValueError(
                f"the namespace {namespace} already lies in {catalog_location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        folder = scratch_folder(spark, "warehouse").uri
        return cls(spark, f"riskweir_{folder.rpartition('-')[2]}", folder)

    def table(self, kind: str, name: str | None = None) -> FolderTable:
        """Open a table, creating it if it does not exist. `name` defaults to `kind`."""
        name = plain_name(name or kind)
        layout = TABLE_KINDS[kind]
        if (existing_kind := self._kind_of(name)) not in (None, kind):
            raise ValueError(f"the table {name} holds {existing_kind}, not {kind}")
        files.make_folder(self.spark, f"{self.location}/{name}/{_KIND_MARKER}{kind}")
        table_args = (self.spark, f"{self.namespace}.{name}", f"{self.location}/{name}")
        if layout.key:
            return KeyedTable(*table_args, layout.schema, layout.key, layout.order)
        return FolderTable(*table_args, layout.schema, layout.partitioning)

    def stored_table(self, name: str) -> FolderTable | None:
        """Return the named table, or None if it does not exist in the warehouse folder."""
        return (kind := self._kind_of(name)) and self.table(kind, name)

    def stored_tables(self) -> dict[str, FolderTable]:
        """Open every table in the folder, which also registers it in the session catalog."""
        names = files.glob_names(self.spark, f"{self.location}/*")
        return {name: table for name in names if (table := self.stored_table(name))}

    def checkpoint(self, job: str) -> str:
        """Return a streaming job's default checkpoint location, which is unique per job."""
        return f"{self.location}/_checkpoints/{job}"

    def _kind_of(self, name: str) -> str | None:
        markers = files.glob_names(
            self.spark, f"{self.location}/{name}/{_KIND_MARKER}*"
        )
        return markers[0].removeprefix(_KIND_MARKER) if markers else None
