"""Map-side deduplication of redelivered events before a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id within each Arrow batch of a few thousand rows. Rows with equal ids must be exact duplicates.

    On a stream, ``dropDuplicates`` does no partial aggregation before its shuffle, so a client that resends one event
    in a loop would overload a single task. This step reduces such duplicates a thousandfold on the map side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
