"""Column expressions over an event's tag list.

Tags arrive as an array of `{id}` objects that may be null, empty, or hold a
null id. Everything downstream works on `tag_ids`: the non-null codes in
stored order, never null itself, so membership tests never turn into nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag codes the metrics read.
ACCURATE = 1801  # accurate pass / effective free kick / shot on target
NOT_ACCURATE = 1802
KEY_PASS = 302
GOAL = 101
OWN_GOAL = 102
DUEL_LOST = 701
DUEL_NEUTRAL = 702
DUEL_WON = 703


def tag_ids(tags: Column) -> Column:
    """Non-null tag ids in stored order, repeats kept; an empty array for null tags."""
    ids = F.transform(tags, lambda t: t["id"])
    return F.coalesce(F.filter(ids, lambda x: x.isNotNull()), F.array().cast("array<int>"))


def has_tag(ids: Column, code: int) -> Column:
    """True when the (non-null) tag id array carries `code`."""
    return F.array_contains(ids, F.lit(code))


def carries(tags: Column, code: int) -> Column:
    """True when the raw tag objects carry `code`; false for null or empty tags.

    Reads the id array with a field extraction rather than a lambda, so the
    test stays in generated code (`array_contains` is null, not false, when a
    null id is present and the code is not, hence the coalesce).
    """
    return F.coalesce(F.array_contains(tags["id"], F.lit(code)), F.lit(False))
