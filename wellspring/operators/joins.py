"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import checkpoint_root

# Largest number of rows a derived lookup table may have to be broadcast.
# Lookup tables here are narrow (a few ints), so this stays well under the
# executors' broadcast memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, *, materialize: bool = False) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs one job that stops after ``max_rows + 1`` rows.  With
    ``materialize`` the frame is first written to the session's checkpoint
    folder, so an expensive lookup (one built from parsed text, say) is
    computed once and the check and the join both read the written copy.
    Above the limit the plain frame is returned and Spark plans a shuffle
    join (which adaptive execution may still turn into a broadcast).
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
