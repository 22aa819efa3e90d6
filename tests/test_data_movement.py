"""Tests for the jobs' shuffle volume, storage and memory usage. All test data is synthetic."""

import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cardgauge import Run, tables
from cardgauge.accounts.auths import flag_gibberish_merchants
from cardgauge.accounts.queries import account_auths
from cardgauge.auths.feed import AuthFeed, deduplicate_auths
from cardgauge.auths.queries import auth_normalize
from cardgauge.cards.crossref import ACCOUNT
from cardgauge.cards.jobs import load_cross_reference
from cardgauge.merchants import gibberish
from cardgauge.models import auth_fraud
from cardgauge.operators import sieve
from cardgauge.sources.scratch import stage
from cardgauge.sources.warehouse import DailyTable
from tests.building import days_ago_date, auth, make_df, make_account_feeds


def iter_plan_nodes(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from iter_plan_nodes(node.children().apply(index))


def shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle that includes ``column``."""
    df.collect()
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    ]


@pytest.fixture
def staged_by(monkeypatch) -> Callable[[object], list[DataFrame]]:
    """Return a helper that records the DataFrames a module passes to ``stage``."""

    def spy_on_stage(module: object) -> list[DataFrame]:
        staged_dfs = []
        monkeypatch.setattr(
            module, "stage", lambda df: staged_dfs.append(df) or stage(df)
        )
        return staged_dfs

    return spy_on_stage


@pytest.fixture
def nothing_is_small(configure) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def resent(make_run, nothing_is_small) -> Run:
    """Create a run with 201 distinct authorisations: one has a padded duplicate and two differ only in MCC."""
    duplicate = auth(5, 1, " T1 ", as_of_date=days_ago_date(3), mcc=" ")
    return make_run(
        make_account_feeds(1)
        | {
            "card_auths": [
                *(auth(5, n) for n in range(200)),
                duplicate,
                auth(5, 2, mcc="1"),
            ]
        }
    )


@pytest.mark.parametrize("words", [4, sieve.FILTER_WORDS])
def test_prefilter_keeps_all_rows_and_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    split_dfs = sieve.split_candidate_matches(
        spark.range(1000), spark.range(0, 1000, 10), ["id"]
    )
    candidates, non_candidates = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(candidates + non_candidates) == list(range(1000)) and set(
        candidates
    ) >= set(range(0, 1000, 10))


def test_deduplication_shuffles_only_candidate_duplicates(resent):
    deduplicated_df = deduplicate_auths(resent.feed("card_auths"))
    assert shuffle_row_counts(deduplicated_df, "merchant_name") == [3]
    assert [row.as_of_date for row in deduplicated_df.collect()] == [
        days_ago_date(5)
    ] * 201


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each daily table, keyed by table name."""
    written_dfs = {}
    original_write_days = DailyTable.write_days

    def record_write(table: DailyTable, df: DataFrame, *days: object) -> int:
        written_dfs[table.folder.uri.rpartition("/")[2]] = df
        return original_write_days(table, df, *days)

    monkeypatch.setattr(DailyTable, "write_days", record_write)
    return written_dfs


def test_gibberish_join_shuffles_only_candidate_matches(spark, nothing_is_small):
    names = [*["SHOP"] * 100, "XQZ", None]
    auths_df = make_df(
        spark, "merchant_name string, cents int", [(name, 1) for name in names]
    )
    scores_df = make_df(
        spark,
        "merchant_name string, gibberish_flag boolean",
        [("SHOP", False), *[("XQZ", True)] * 2],
    )
    flagged_df = flag_gibberish_merchants(auths_df, scores_df)
    assert shuffle_row_counts(flagged_df, "cents") == [1]
    actual = Counter(
        (row.merchant_name, row.is_gibberish) for row in flagged_df.collect()
    )
    assert actual == {("SHOP", None): 100, ("XQZ", True): 1, (None, None): 1}


def count_pairs_locally(texts: pa.Array) -> dict[str, int]:
    """Return the character bigram counts a single task would produce for ``texts``, computed in-process."""
    stub_df = SimpleNamespace(
        mapInArrow=lambda func, _: next(func([pa.record_batch({"text": texts})]))
    )
    counts = gibberish._count_pairs(stub_df)["pair_count"].to_pylist()
    bigrams = map("".join, product(gibberish.ALPHABET, repeat=2))
    return {
        bigram: count for bigram, count in zip(bigrams, counts, strict=True) if count
    }


def test_bigram_counting_peak_memory_is_below_batch_size():
    texts = pa.array(["ab" * 5_000_000, *["cd" * 1000] * 5000])
    tracemalloc.start()
    try:
        counts = count_pairs_locally(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts == {
        "ab": 5_000_000,
        "ba": 4_999_999,
        "cd": 5_000_000,
        "dc": 4_995_000,
    }
    assert peak_bytes < texts.nbytes / 2


@pytest.fixture
def fraud_inputs(spark, resent) -> tuple:
    """Build the fraud classifier's inputs, with one disputed approval."""
    case_sql = f"""'K1' AS case_id, 'T1' AS card_token, 'A1' AS {ACCOUNT}, '06' AS loss_type_cd,
        DATE'{days_ago_date(2)}' AS reported_date, 7D AS gross_fraud_amt, 7D AS net_fraud_amt"""
    charge_sql = f"""'K1' AS case_id, 'T1' AS card_token, 'M1' AS merchant_id, 7.00 AS transaction_amt,
        TIMESTAMP_NTZ'{days_ago_date(4)}' AS transaction_dt"""
    cases_df = spark.sql(f"SELECT {case_sql}")
    charges_df = spark.sql(f"SELECT {charge_sql}")
    return (
        AuthFeed.of(resent),
        cases_df.select("card_token", ACCOUNT),
        cases_df,
        charges_df,
        resent.day,
    )


def test_labelling_does_not_reshuffle_all_approvals(fraud_inputs, staged_by):
    staged_dfs = staged_by(auth_fraud)
    examples_df = auth_fraud.build_labelled_examples(*fraud_inputs)
    shuffle_counts = [
        count
        for df in (*staged_dfs, examples_df)
        for count in shuffle_row_counts(df, "tran_ts")
    ]
    assert sorted(shuffle_counts) == [1, 3, 201, 201, 201]
    assert [row.tran_amount for row in examples_df.collect() if row.is_disputed] == [7]


def test_context_is_one_row_per_key_and_features_are_not_staged(
    fraud_inputs, staged_by
):
    staged_dfs = staged_by(auth_fraud)
    assert auth_fraud.score_approvals(*fraud_inputs).count() == 201
    assert "double" not in {
        data_type for df in staged_dfs for _, data_type in df.dtypes
    }
    assert shuffle_row_counts(staged_dfs[-1], "by_day") == [1, 1]


def test_heavily_duplicated_row_does_not_cause_unique_rows_to_shuffle(
    make_run, nothing_is_small
):
    duplicates = [
        auth(9, 1000, as_of_date=days_ago_date(1 + index % 9)) for index in range(500)
    ]
    deduplicated_df = deduplicate_auths(
        make_run({"card_auths": [*duplicates, *(auth(9, n) for n in range(50))]}).feed(
            "card_auths"
        )
    )
    assert shuffle_row_counts(deduplicated_df, "merchant_name") == [1]
    assert [row.as_of_date for row in deduplicated_df.collect()] == [
        days_ago_date(9)
    ] * 51


@pytest.mark.parametrize("step", [1, 2, 3, 7])
def test_bigram_counts_are_independent_of_chunk_boundaries(monkeypatch, step):
    monkeypatch.setattr(gibberish, "_STEP_BYTES", step)
    texts = pa.array(["not in the batch", "Aé-b", "", "c", "123", "ab\nb a", ""])[1:]
    assert count_pairs_locally(texts) == {"ab": 2, "b ": 1, " a": 1}
    assert count_pairs_locally(pa.array(["", ""])) == {}


def test_authorisations_join_to_accounts_in_one_shuffle(spark, resent):
    assert sorted(
        shuffle_row_counts(
            account_auths(spark, resent.config.feed_folder), "merchant_name"
        )
    ) == [3, 201]


def test_normalisation_shuffles_only_candidate_duplicates(spark, resent):
    normalised_df = auth_normalize(spark, resent.config.feed_folder)
    assert shuffle_row_counts(normalised_df, "merchant_name") == [3]
    assert [row.as_of_date for row in normalised_df.collect()] == [
        days_ago_date(5)
    ] * 201


def test_stored_tables_are_compressed_with_zstd(spark, make_run):
    run = make_run()
    run.store("daily", spark.range(3))
    run.warehouse.snapshot("whole").write(spark.range(3))
    for df in (run.stored("daily"), run.warehouse.snapshot("whole").read()):
        assert {
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in df.inputFiles()
        } == {"ZSTD"}


def test_long_texts_are_chunked_for_python_workers_without_losing_bigrams(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [
        "Ab é-c\nd" * 20_000,
        "x" + "1" * 1000 + "y",
        "",
        "é",
        *("z" * size for size in (1, 511, 512, 513)),
    ]
    input_dfs = []
    original_count_pairs = gibberish._count_pairs
    expected = count_pairs_locally(pa.array(texts))
    monkeypatch.setattr(
        gibberish,
        "_count_pairs",
        lambda df: input_dfs.append(df) or original_count_pairs(df),
    )
    model_df = gibberish.train_model(
        make_df(spark, "text string, lang string", [(text, "en") for text in texts])
    )
    assert {
        row.first_char + row.second_char: row.pair_count
        for row in model_df.collect()
        if row.pair_count
    } == expected
    assert max(len(row.text) for row in input_dfs[0].collect()) < 1000


def test_account_join_shuffles_only_active_account_rows_and_preserves_codes(
    spark, make_run, nothing_is_small
):
    active_auths = [
        auth(1, 1, mcc="ÿ|é", strategy=" 1,2 ", aav_ctrl="\ufffd"),
        auth(1, 2, trancode=None, merchant_id=" "),
    ]
    run = make_run(
        make_account_feeds(1)
        | {"card_auths": [*active_auths, *(auth(1, n, "unknown") for n in range(100))]}
    )
    joined_df = account_auths(spark, run.config.feed_folder)
    assert max(shuffle_row_counts(joined_df, "merchant_name")) == 2 and not any(
        shuffle_row_counts(joined_df, "mcc")
    )
    expected_df = AuthFeed.of(run).authorisations().where("card_token = 'T1'")
    assert Counter(joined_df.drop(ACCOUNT, "age").collect()) == Counter(
        expected_df.collect()
    )
