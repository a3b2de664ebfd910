import pytest

from borrowdesk.llm.prefilter import probably_among
from tests.llm.corpus import get_executed_plan


@pytest.mark.parametrize(
    "most_bits, most_false_passes",
    [(2**29, 400), (1, 40_000)],
    ids=["roomy", "overfull"],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, many_tasks, most_bits, most_false_passes
):
    df = spark.range(50_000).selectExpr(
        "nullif(string(id), '0') AS key", "id % 5 = 0 AS listed"
    )
    flagged_df = probably_among(df, df.filter("listed"), "key", "passes", most_bits)
    assert "hashpartitioning" not in get_executed_plan(
        flagged_df
    ) and flagged_df.columns == ["key", "listed", "passes"]
    match_counts = dict(flagged_df.filter("passes").groupBy("listed").count().collect())
    assert match_counts[True] == 10_000 and match_counts[False] <= most_false_passes


def test_empty_key_set_matches_no_rows(spark):
    assert probably_among(spark.range(2), spark.range(0), "id", "passes").collect() == [
        (0, False),
        (1, False),
    ]
