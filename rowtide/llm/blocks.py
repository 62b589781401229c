"""Meeting rows block by block: one bounded set of rows per block, and any number of visitors streamed past it.

A join that a hash key cannot express is dealt out as blocks.  Each block keeps
its *residents* in memory, a bounded number; all other rows that may match them
arrive as *visitors*, batch after batch, and are dropped once compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Block(Protocol):
    """What is done with one block."""

    def settle(self, residents: pa.Table) -> Iterator[pa.RecordBatch]:
        """Take in the block's residents; called once, before any visitor."""

    def visit(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Compare some visitors with the residents."""

    def leave(self) -> Iterator[pa.RecordBatch]:
        """Give what is left to say about the residents."""


def meet(rows: DataFrame, make: Callable[[], Block], schema: str) -> DataFrame:
    """Run a ``Block`` over each value of column ``block`` (long); ``visitor`` (boolean) tells the rows apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, waiting = None, None, []  # no block while it has no residents: then visitors match nothing

        def settled() -> Iterator[pa.RecordBatch]:
            nonlocal waiting, block
            if waiting:
                block = make()
                yield from block.settle(pa.Table.from_batches(waiting))
                waiting = []

        for batch in batches:
            state = batch["block"].to_numpy() * 2 + batch["visitor"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(state)) + 1).tolist(), len(state)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                if begin == end:
                    continue
                piece, here = batch.slice(begin, end - begin), int(state[begin])
                if here // 2 != number:
                    yield from settled()
                    if block:
                        yield from block.leave()
                    number, block = here // 2, None
                if here % 2:
                    yield from settled()
                    if block:
                        yield from block.visit(piece)
                else:
                    waiting.append(piece)
        yield from settled()
        if block:
            yield from block.leave()

    return rows.repartition("block").sortWithinPartitions("block", "visitor").mapInArrow(run, schema)
