"""Deduplicate streaming events, regardless of how often or how late they are delivered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Settings for ``deduplicate_events`` on fixed-width events, where the row limit bounds batch size.
# Unless the byte limit is at its maximum, Spark measures all of a batch's buffers after every row.
ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def deduplicate_events(events: DataFrame, key: str) -> DataFrame:
    """Keep the first event for each key. No watermark is set, as it would drop late events.

    Streaming ``dropDuplicates`` shuffles all rows first, so a heavily duplicated event would skew
    one task. To avoid this, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates([key])
