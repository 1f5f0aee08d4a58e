"""Streaming job for the fraud topic. Every message is either enriched or quarantined."""

from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskweir.operators import decoding
from riskweir.operators.frames import persisted, repartition_if_needed
from riskweir.sources.tables import Table
from riskweir.streaming.ordering import ArrivalOrderBuffer
from riskweir.streaming.runner import StreamSettings, start_foreach_batch

# Each task writes a file, so coalesce low-volume batches to avoid many small files.
MIN_ROWS_PER_TASK = 10_000


class Enrichment(Protocol):
    """Transforms a batch's accepted events into output rows, valid within the `with` block."""

    def __call__(
        self, events: DataFrame, commit_id: str
    ) -> AbstractContextManager[DataFrame]: ...


def start_event_stream(
    messages: DataFrame,
    enrich: Enrichment,
    output: Table,
    quarantine: Table,
    settings: StreamSettings,
    order_buffer: ArrivalOrderBuffer | None = None,
) -> StreamingQuery:
    """Decode each batch once, quarantine messages without a finite amount and append the rest.

    Pass `order_buffer` if the enrichment depends on arrival order.
    """

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        validated = decoding.validate_fraud_messages(repartition_if_needed(batch))
        with persisted(decoding.drop_valid_payloads(validated)) as cached:
            validated = cached.coalesce(cached.count() // MIN_ROWS_PER_TASK + 1)
            quarantine.append(decoding.filter_rejected(validated), commit_id)
            ready = order_buffer(validated, commit_id) if order_buffer else validated
            with enrich(decoding.filter_accepted(ready), commit_id) as enriched:
                output.append(enriched.to(output.schema), commit_id)

    return start_foreach_batch(messages, settings, write_batch)
