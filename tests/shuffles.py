"""Helpers for counting shuffled rows from the statistics in executed query plans."""

import contextlib
import io
import re
import threading
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.tables import with_ingest_seq, quote

_EXPLAIN_LOCK = threading.Lock()

PANEL_ROWS = 1200


def make_synthetic_feed() -> list[dict]:
    """Build a feed of ``PANEL_ROWS`` symbol/date rows, plus a duplicate of the first key with a different fee."""
    rows = [
        quote(f"S{symbol_index}", offset)
        for offset in range(12)
        for symbol_index in range(PANEL_ROWS // 12)
    ]
    return with_ingest_seq([*rows, quote("S0", 0, borrow_fee_bps=999.0)])


def count_shuffled_values(df: DataFrame) -> Counter[str]:
    """Execute the DataFrame and return the number of shuffled values per column."""
    df.collect()
    with _EXPLAIN_LOCK, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    plan, counts = buffer.getvalue(), Counter()
    for stage_id, row_count in set(
        re.findall(
            r"ShuffleQueryStage \((\d+)\), Statistics.*rowCount=([\d.E+]+)", plan
        )
    ):
        columns = re.search(rf"\({stage_id}\) ShuffleQueryStage\nOutput(.*)", plan)[1]
        counts.update(
            dict.fromkeys(re.findall(r"(\w+)#", columns), int(float(row_count)))
        )
    return counts


@contextlib.contextmanager
def shuffled_by_writes() -> Iterator[Counter[str]]:
    """Sum ``count_shuffled_values`` over all writes in the block. The yielded counter is populated on exit."""
    original_init = DataFrameWriter.__init__
    counts_per_write = []
    total_counts = Counter()

    def counting_init(writer: DataFrameWriter, df: DataFrame) -> None:
        counts_per_write.append(count_shuffled_values(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", counting_init)
        yield total_counts
    total_counts.update(sum(counts_per_write, Counter()))
