"""One pass over a table's rows that judges their texts and carries every other column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_texts(docs: DataFrame, text_col: str, make_judge: Callable[[], Callable[[str | None], bool]]
               ) -> DataFrame:
    """The rows whose text the judge accepts, all columns as they are.

    ``make_judge`` is called once a task, so that a judge may keep caches. The rows
    are filtered where they are read: no shuffle and no row key. Null texts are judged too.
    """
    at = docs.columns.index(text_col)

    def run(batches):
        judge = make_judge()
        for batch in batches:
            yield batch.filter(pa.array([bool(judge(t)) for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
