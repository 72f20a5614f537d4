"""Deduplicate rows that a stream delivers more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_paragraph_stream(stream_df: DataFrame) -> DataFrame:
    """Return ``para_id`` and ``text``, deduplicated by ``para_id`` with no watermark.

    The state store holds one ID per paragraph. Unlike the batch version, streaming
    ``dropDuplicates`` shuffles every duplicate of an ID to a single task, so each Arrow batch is
    deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["para_id"], return_index=True)
            yield batch.take(first_indices)

    df = stream_df.select("para_id", "text")
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["para_id"])
