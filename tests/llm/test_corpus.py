"""Tests for fold assignment, training samples, prefix sums and range partitioning."""

import zlib
from itertools import accumulate

from pyspark.sql import functions as F

from docklane.llm.corpus import in_fold, labelled_sample
from docklane.llm.ranges import range_index, with_exclusive_prefix_sum
from tests.comparison import values
from tests.llm.samples import documents, labels
from tests.made_up import make_df


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids_df = make_df(spark, "doc_id bigint", [(n,) for n in (None, *range(-20, 20))])
    expected = [n for n in range(-20, 20) if zlib.crc32(str(n).encode()) % 4 == 2]
    assert values(ids_df.filter(in_fold(2, 4)), "doc_id") == expected
    assert ids_df.filter(~in_fold(2, 4)).count() == 41 - len(expected)


def test_sample_respects_row_and_char_limits_and_ignores_partitioning(spark):
    docs_df = documents(spark, ["x" * 1000, *(f"text {n:05}" for n in range(60))])
    labels_df = labels(spark, [(n, None if n == 1 else n % 2) for n in range(500)])
    row_limited = labelled_sample(docs_df, labels_df, max_rows=10, max_chars=10_000)
    assert row_limited.num_rows == 10
    assert row_limited == labelled_sample(
        docs_df.repartition(5), labels_df, max_rows=10, max_chars=10_000
    )
    char_limited = labelled_sample(
        docs_df, labels_df, max_rows=100, max_chars=75, per_label=True
    )
    assert sorted(char_limited["label"].to_pylist()) == [0] * 7 + [1] * 7


def test_prefix_sum_spans_slices_within_each_group(spark):
    rows = [(group, n // 7, n) for group in (None, "a") for n in range(30)]
    sliced_df = make_df(spark, "team string, slice int, amount int", rows).repartition(
        4
    )
    totals_df = with_exclusive_prefix_sum(
        sliced_df, "amount", ["amount"], within=["team"]
    )
    prefix_sums = [0, *accumulate(range(29))]
    assert values(totals_df, "team", "amount", "before") == [
        (g, n, prefix_sums[n]) for g, _, n in rows
    ]


def test_range_lower_bound_is_inclusive_beyond_double_precision(spark):
    keys_df = make_df(spark, "key bigint", [(2**62 + n,) for n in range(4)])
    ranges_df = keys_df.select(
        range_index(F.col("key"), [2**62 + 1, 2**62 + 3]).alias("range")
    )
    assert values(ranges_df, "range") == [0, 1, 1, 2]
