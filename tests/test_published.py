"""Publishing without renames: a stop between any two files leaves nothing that readers see."""

import pytest

from skyfold import session
from skyfold.sources import published


def test_only_the_first_to_finish_counts(spark):
    path = session.new_work_dir(spark, "test-race") + "/table"
    one, two = spark.range(1), spark.range(2)

    def late(target):
        two.write.parquet(target)
        published.publish_parquet(spark, one, path)  # another job publishes the same path meanwhile

    with pytest.raises(published.AlreadyPublishedError):
        published.publish(spark, path, late)
    assert published.read_parquet(spark, path).count() == 1
    with pytest.raises(published.AlreadyPublishedError):
        published.publish_parquet(spark, one, path)
