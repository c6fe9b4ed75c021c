"""Hash keys derived from business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import as_column


def surrogate_key(*business_key: Column | str) -> Column:
    """Return a non-null 64-bit hash that depends only on the business key.

    ``xxhash64`` skips nulls, so (a, null) and (null, a) would collide unless each value were prefixed
    with its null flag. The hash is one-to-one on a single bigint, so account numbers never collide.
    """
    return F.xxhash64(
        *(part for value in business_key for part in (F.isnull(value), value))
    )


def portable_key(*business_key: Column | str) -> Column:
    """Return a key that any system can reproduce: the MD5 of the values joined by '|', with '~' for null."""
    values = [
        F.coalesce(as_column(value).cast("string"), F.lit("~"))
        for value in business_key
    ]
    return F.md5(F.concat_ws("|", *values))
