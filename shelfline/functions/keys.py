"""Surrogate keys for staged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part before hashing; it must stay this exact string so that
# keys agree with those produced by the warehouse models the feed was first built with.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-', with NULL parts tokenised.

    `concat_ws` would silently skip NULLs, so every part is replaced by the token first.
    """
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_TOKEN)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
