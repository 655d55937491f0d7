"""Join keys that keep rows without a reference from piling into one task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No real identifier starts with this character.
_NO_MATCH_PREFIX = "\u0000"


def spread_null_key(key: Column, *row_id: str) -> Column:
    """The key, or for a NULL key a value unique to the row that matches nothing.

    An equi-join never matches a NULL key, but Spark still hashes every such
    row to the same shuffle partition; when many rows lack a reference that
    one task gets them all. Replacing NULL with a prefix no real key carries
    plus a hash of the row's own identifier spreads them over all partitions
    without changing the join result. The hash is deterministic, so a
    retried task sends each row to the same place.
    """
    salt = F.concat(F.lit(_NO_MATCH_PREFIX), F.xxhash64(*[F.col(c) for c in row_id]).cast("string"))
    return F.when(key.isNull(), salt).otherwise(key)
