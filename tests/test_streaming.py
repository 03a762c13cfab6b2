"""Test that streaming jobs recover from crashes and handle late duplicates, regardless of arrival order."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.frames import select_columns
from halfstar.models.fitting import fit_additive
from halfstar.operators.copies import deduplicate_locally
from halfstar.plans.inputs import InputTables
from halfstar.streaming.job import StreamJob
from tests.made_up import as_table

FEED = ["rating_feed"]
REQUESTS = ["score_requests"]


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return InputTables(spark, sample_dir)


@pytest.fixture(scope="module")
def model(inputs):
    return fit_additive(inputs.model_rows())


def simulate_crash_before_commit(job, *streams):
    """Fail the job after a micro-batch is written to the tables but before it is committed to the checkpoint."""

    def for_each_batch(name, stream, handle, **options):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise OSError("power cut")

        return StreamJob._for_each_batch(job, name, stream, handle_and_crash, **options)

    job._for_each_batch = for_each_batch
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run(*streams)


def write_input_file(table, directory, name):
    directory.mkdir(exist_ok=True)
    pq.write_table(table, directory / f"{name}.parquet")


def test_deduplicates_hot_key_within_each_partition(spark):
    skewed_df = select_columns(
        spark.range(0, 9000, numPartitions=3), event_id="IF(id % 3 = 0, id, -1)"
    )
    assert sorted(
        row.event_id for row in deduplicate_locally(skewed_df, "event_id").collect()
    ) == [-1] * 3 + [*range(0, 9000, 3)]
