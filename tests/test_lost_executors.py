"""Results must not change when shuffle files and cached blocks are lost and have to be recomputed."""

import pytest
from pyspark.sql import functions as F
from prodrome.operators.numbering import number_rows


def count_cached_tables(spark):
    """Count the cached tables whose first block is present in the block manager."""
    block_manager = spark._jsc.sc().env().blockManager()
    first_block_ids = [
        spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        for rdd_id in spark._jsc.getPersistentRDDs()
    ]
    return sum(
        block_manager.getStatus(block_id).isDefined() for block_id in first_block_ids
    )


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate executor loss; return the number of cached tables lost."""
    block_manager = spark._jsc.sc().env().blockManager()
    n_cached_before = count_cached_tables(spark)
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)
    return n_cached_before - count_cached_tables(spark)


def test_row_numbers_are_deterministic_after_executor_loss(spark):
    shuffled_df = (
        spark.range(5000)
        .select((F.col("id") * 7919 % 5003).alias("key"))
        .repartition(7)
    )
    numbered_df = number_rows(shuffled_df, "number", ["key"])
    before = sorted(numbered_df.collect())
    simulate_executor_loss(spark)
    assert sorted(numbered_df.collect()) == before
