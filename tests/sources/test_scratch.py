"""Stored intermediate rows. The damage to a file is made up for the test."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from millrace.sources.scratch import materialize


def test_corrupt_materialized_data_is_detected_without_checksum_files(spark):
    materialized_df = materialize(
        spark.range(0, 5_000, 1, 1).select(F.xxhash64("id").alias("noise"))
    )
    file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert (
        list(file.parent.iterdir()) == [file]
        and len(materialized_df.collect()) == 5_000
    )

    content = bytearray(file.read_bytes())
    content[20_000] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        materialized_df.agg(F.max("noise")).collect()
