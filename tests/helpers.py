"""Shared helpers: building small hit tables and comparing rows."""

import datetime as dt
import math
from collections import Counter

from orthoplex.schemas import HITS_SCHEMA

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def hits_df(spark, text: str, run_id: int = 1):
    """Hits from whitespace-separated lines of the eight positional columns."""
    rows = []
    for i, line in enumerate(l for l in text.strip().splitlines() if l.strip()):
        q, s, qt, st, mant, exp, ident, match = line.split()
        rows.append(
            (q, s, int(qt), int(st), float(mant), int(exp), float(ident), float(match), run_id, T0 + dt.timedelta(seconds=i))
        )
    return spark.createDataFrame(rows, HITS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows):
    """Rows as a multiset of normalized tuples."""
    return Counter(norm(tuple(r)) for r in rows)
