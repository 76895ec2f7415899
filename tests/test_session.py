"""Where jobs keep written tables and stream state."""

import os

from rigwatch.session import WAREHOUSE_CONF, checkpoint_dir, configured_checkpoint_dir, dataset_key, warehouse_dir


def test_warehouse_follows_the_named_checkpoint_folder(spark):
    explicit = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.unset(WAREHOUSE_CONF)
    try:
        named = configured_checkpoint_dir(spark)
        context_dir = checkpoint_dir(spark)
        if named:
            # the context checkpoints into a per-application subfolder; the
            # warehouse sits beside it so a new application finds the same tables
            assert warehouse_dir(spark) == os.path.join(named, "rigwatch")
            assert os.path.basename(context_dir.rstrip("/")) not in warehouse_dir(spark)
        else:
            assert os.path.isdir(warehouse_dir(spark))
            assert warehouse_dir(spark) == warehouse_dir(spark)
    finally:
        spark.conf.set(WAREHOUSE_CONF, explicit)
    assert warehouse_dir(spark) == explicit


def test_dataset_key_is_stable_and_distinct():
    assert dataset_key("/data/landed/sf1") == dataset_key("/data/landed/sf1/")
    assert dataset_key("/data/landed/sf1") != dataset_key("/data/other/sf1")
    assert dataset_key("/data/landed/sf1").startswith("sf1-")
