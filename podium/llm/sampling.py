"""Bounded sampling of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


def sample_by_key(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return all rows for the `max_keys` keys with the lowest hashes, regardless of partitioning."""
    key_hashes = df.select(xxhash64(key).alias("lot")).distinct()
    max_hash = key_hashes.orderBy("lot").limit(max_keys).agg(F.max("lot")).first()[0]
    return df.filter(xxhash64(key) <= lit(max_hash))
