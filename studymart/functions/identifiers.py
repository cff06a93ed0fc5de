"""Account ID pseudonymisation and event ID generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2


def hash_account_id(account_id: Column, salt: str) -> Column:
    """Return the lowercase hex SHA-256 digest of the account ID prefixed with ``salt``."""
    if not salt:
        raise ValueError("an empty salt would let anyone recompute the pseudonyms")
    return sha2(concat(lit(salt), account_id), 256)


def derive_event_id(request_id: Column) -> Column:
    """Derive an event ID from the request ID, for events that have none.

    The ID is deterministic, so task retries and replayed batches produce the same value.
    """
    return sha2(concat(lit("request:"), request_id), 256)
