"""A feed of changes from a keyed table's commit history, for copies kept elsewhere.

The history is read as a stream of appended commits.  Whether a record was live before a
commit is kept as state per record, so each commit is read once and never again, and a
stopped feed goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from rowtide.operators.history import DELETE

INSERTED, UPDATED, DELETED = "insert", "update", "delete"


def commit_changes(history: DataFrame, identity: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per commit and record it changed: commit_id, commit_ts, the identity, change and the ``order`` columns.

    ``history`` is a stream that delivers whole commits, later ones not before earlier ones.  Identity and
    ``order`` columns are text.  A commit's row for a record is the greatest by ``order``, nulls being
    least.  ``change`` is 'insert', 'update' or 'delete'; deleting a record that is not live is no change.
    """
    schema = ", ".join(["commit_id long", "commit_us long", *(f"`{c}` string" for c in identity), "change string",
                        *(f"`{c}` string" for c in order)])

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        newest: dict[tuple, tuple] = {}
        for batch in batches:
            for us, commit, operation, *values in zip(*(batch[c] for c in ("commit_us", "commit_id", "operation", *order))):
                rank = tuple((v is not None, v or "") for v in values)
                newest[us, commit] = max(newest.get((us, commit), (rank, operation, values)), (rank, operation, values),
                                         key=lambda row: row[0])
        live, out = state.get[0] if state.exists else False, []
        for (us, commit), (_, operation, values) in sorted(newest.items()):
            if operation != DELETE or live:
                out.append((commit, us, *key, DELETED if operation == DELETE else UPDATED if live else INSERTED, *values))
            live = operation != DELETE
        state.update((live,))
        yield pd.DataFrame(out, columns=["commit_id", "commit_us", *identity, "change", *order])

    rows = history.select("commit_id", F.unix_micros("commit_ts").alias("commit_us"), "operation", *identity, *order)
    changes = rows.groupBy(*identity).applyInPandasWithState(follow, schema, "live boolean", "append", GroupStateTimeout.NoTimeout)
    return changes.select("commit_id", F.timestamp_micros("commit_us").alias("commit_ts"), *identity, "change", *order)


def feed_changes(history: DataFrame, identity: Sequence[str], order: Sequence[str], output: str, checkpoint: str,
                 available_now: bool = False, trigger_seconds: int = 60) -> StreamingQuery:
    """Write the changes of every new commit to Parquet files at ``output``, each once.  Read that folder with Spark."""
    writer = commit_changes(history, identity, order).writeStream.format("parquet").option("path", output)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
