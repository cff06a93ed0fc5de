"""Salt rotation for pseudonymized user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from studymart.functions.identifiers import hash_account_id
from studymart.operators.intake import check_claims
from studymart.operators.skew import BloomFilter, lookup_join, split_by_filters
from studymart.schemas import FIRST_SALT_VERSION, SALT_VERSION, USER

_HOT_KEY_THRESHOLD = 20_000


def build_hash_mapping(
    requests: DataFrame, audience: str, old_salt: str, new_salt: str
) -> DataFrame:
    """Map the current user hash to ``new_hash`` for every subject with valid claims.

    Hashing is one-way, so only subjects still present in ``requests`` can be migrated.
    """
    valid = check_claims(requests.select("aud", "sub"), audience).filter(
        col("reason").isNull()
    )
    subject = col("sub")
    return (
        valid.select(subject)
        .distinct()
        .select(
            hash_account_id(subject, old_salt).alias(USER),
            hash_account_id(subject, new_salt).alias("new_hash"),
        )
    )


def rehash(df: DataFrame, mapping: DataFrame, new_version: int) -> DataFrame:
    """Replace user hashes found in ``mapping`` and set their ``salt_version`` to ``new_version``.

    Hot keys would skew a shuffle join, so their mapping entries are broadcast instead. The
    broadcast holds at most about one entry per 20,000 rows.
    """
    if SALT_VERSION not in df.columns:
        df = df.withColumn(SALT_VERSION, lit(None).cast("long"))
    rotated_version = when(col("new_hash").isNotNull(), new_version)
    version = coalesce(rotated_version, SALT_VERSION, lit(FIRST_SALT_VERSION))
    hot_key_filter = BloomFilter.of_frequent(df, [USER], _HOT_KEY_THRESHOLD)
    hot_df, remaining_df = split_by_filters(df, hot_key_filter)
    hot_mapping, _ = split_by_filters(mapping, hot_key_filter)
    return (
        lookup_join(remaining_df, mapping, [USER])
        .unionByName(hot_df.join(broadcast(hot_mapping), USER, "left"))
        .withColumns({USER: coalesce("new_hash", USER), SALT_VERSION: version})
        .select(*df.columns)
    )
