import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from shelfledger.llm import queries
from shelfledger.llm.mixing import SourceMix, named_weights, cyclic_weights
from tests.llm.support import make_edge_case_documents, table
from tests.support import get_physical_plan, rows

TOKEN_COUNT_SCHEMA = "doc_id long, source string, tokens int"


def test_targets_are_capped_and_excess_is_redistributed(large_spark):
    # 700 tokens are split 1:2:3:1. Capping "a" at 30 pushes "é" over its cap of 315; the other two split the rest.
    docs = table(
        large_spark,
        TOKEN_COUNT_SCHEMA,
        [(1, "B", 300), (2, "a", 10), (3, "é", 105), (4, None, 285)],
    )
    report_df = SourceMix(docs, cyclic_weights((1, 2, 3)), size=col("tokens")).report()
    assert rows(report_df, "doc_id", "target", "copies") == [
        (1, 177.5, 1),
        (2, 30, 3),
        (3, 315, 3),
        (4, 177.5, 1),
    ]


def test_threshold_samples_match_sort_based_reference_and_nest_across_budgets(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "books", "code", None], [20, 2, 1, 1], k=20_000)
    docs = table(
        spark,
        TOKEN_COUNT_SCHEMA,
        [
            (doc_id, source, rng.randint(1, 500))
            for doc_id, source in enumerate(sources)
        ],
    )
    weights = named_weights({"hot": 5, "books": 2, None: 1})
    mix = SourceMix(docs, weights, budgets=(0.1, 0.5, 1.0), size=col("tokens"))
    report_df = mix.report().withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    )

    strata = defaultdict(list)
    copies_by_doc = defaultdict(dict)
    for doc in sorted(report_df.collect(), key=lambda doc: doc.draw):
        strata[doc.source, doc.budget].append(doc)
        copies_by_doc[doc.doc_id][doc.budget] = doc.copies
    for stratum in strata.values():
        full_epochs, remaining_tokens = divmod(
            stratum[0].target, stratum[0].source_size
        )
        for doc in stratum:
            assert doc.copies == full_epochs + (2 * remaining_tokens >= doc.size)
            remaining_tokens -= doc.size
    assert len(strata) == 12 and not any(doc.copies for doc in strata["code", 1.0])
    assert all(
        copies[0.1] <= copies[0.5] <= copies[1.0] for copies in copies_by_doc.values()
    )

    half_budget_df = mix.documents(0.5)
    assert Counter(doc.doc_id for doc in half_budget_df.collect()) == Counter(
        {doc_id: copies[0.5] for doc_id, copies in copies_by_doc.items()}
    )
    assert "Sort" not in get_physical_plan(half_budget_df)
    with pytest.raises(ValueError, match="budgets"):
        mix.documents(0.2)


def test_mix_counts_all_edge_case_rows_and_preserves_columns(large_spark):
    docs = make_edge_case_documents(large_spark)
    mix = SourceMix(docs, queries.SOURCE_WEIGHTS)
    report_rows = mix.report().collect()
    assert Counter((doc.doc_id, doc.size) for doc in report_rows) == Counter(
        (doc.doc_id, len((doc.text or "").encode().split())) for doc in docs.collect()
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )
    assert mixed_df.count() == sum(doc.copies for doc in report_rows)


@pytest.mark.parametrize("content", [[], [(1, "web", 0), (2, "web", None)]])
def test_input_without_tokens_produces_empty_mix(spark, content):
    mix = SourceMix(
        table(spark, TOKEN_COUNT_SCHEMA, content),
        queries.SOURCE_WEIGHTS,
        size=col("tokens"),
    )
    assert mix.documents().count() == 0 and rows(mix.report(), "target", "taken") == [
        (0, 0)
    ] * len(content)


def test_query_samples_each_source_to_within_half_a_document_of_target(
    spark, sample_dir
):
    by_source = queries.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    totals = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(source.target for source in totals) == pytest.approx(
        sum(source.source_size for source in totals)
    )
    assert all(
        abs(source.taken - source.target) <= source.largest / 2 for source in totals
    )
