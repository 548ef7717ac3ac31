"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-`` (dates as ``yyyy-MM-dd``).

    A NULL part contributes an empty string, so the key itself is never NULL.
    """
    texts = []
    for part in parts:
        c = F.col(part) if isinstance(part, str) else part
        texts.append(F.coalesce(c.cast("string"), F.lit("")))
    joined = texts[0] if len(texts) == 1 else F.concat_ws("-", *texts)
    return F.md5(joined)
