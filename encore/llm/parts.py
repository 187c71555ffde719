"""Searching a table in parts: each part stays in one task, and all queries are streamed past it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import ship_package_to_workers

#: Most rows of a part, and the fewest for which another task is worth its cost.
PART_ROWS, LEAST_ROWS = 1 << 16, 1 << 10


def parts_for(df: DataFrame) -> int:
    """How many parts a table needs so that each is small enough and all cores have work."""
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // PART_ROWS), min(cores, rows // LEAST_ROWS))


def search_parts(rows: DataFrame, queries: DataFrame, parts: int, row_id: str,
                 index: Callable[[pd.DataFrame], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """What every part of `rows` answers to every query.

    Rows are dealt to parts by `row_id` and never copied; queries are sent to each part. `index` is called
    with the rows of a part and returns a function from a batch of queries to a frame of `schema`. `queries` may have
    columns that `rows` lacks, and the other way round; those are null. A task holds one part and one batch of queries.
    """
    ship_package_to_workers()
    dealt = rows.withColumns({"__part": F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int"), "__asks": F.lit(False)})
    sent = queries.withColumns({"__part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "__asks": F.lit(True)})

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        answer = None
        for batch in batches:
            asks = batch["__asks"]
            if not asks.all():
                held.append(batch[~asks])
            if asks.any() and held:
                if answer is None:
                    answer = index(pd.concat(held, ignore_index=True))
                yield answer(batch[asks])

    together = dealt.unionByName(sent, allowMissingColumns=True).repartitionById(parts, "__part")
    return together.sortWithinPartitions("__asks").mapInPandas(answers, schema)
