"""Tests for the gibberish name model and the accuracy of approximate merchant and MCC aggregates."""

import math
import random
import string
from collections import defaultdict

import pytest

from cardgauge.merchants import jobs, queries
from cardgauge.merchants.gibberish import flagged_names, score_names, train_model
from tests.building import days_ago_date, auth, feed, make_df
from tests.comparing import collect_multiset, collect_by_key


def test_bigrams_are_counted_per_line_after_removing_unsupported_characters(spark):
    texts = [("A-é1b\nb  ", "en"), ("ab", "en"), ("ba", "fr"), (None, "en")]
    model = train_model(
        feed(
            spark, "documents", [{"text": text, "lang": lang} for text, lang in texts]
        ).coalesce(1)
    )
    bigram_counts = collect_multiset(
        model.where("pair_count > 0"), "first_char", "second_char", "pair_count"
    )
    assert set(bigram_counts) == {("a", "b", 2), ("b", " ", 1), (" ", " ", 1)}
    names_df = make_df(
        spark, "merchant_name string", [["A.b"], ["ab" * 5000 + "z"], ["x1"], [None]]
    )
    long_name_avg_log_prob = (
        5000 * math.log(12 / 272) + 5000 * math.log(10 / 271)
    ) / 10000
    actual = [row.plausibility for row in score_names(names_df, model, 50).collect()]
    assert actual == pytest.approx(
        [12 / 272, math.exp(long_name_avg_log_prob), 1, 1], rel=1e-9
    )


def test_model_trained_on_english_flags_random_strings_but_not_real_names(
    spark, samples
):
    model = queries.gibberish_model_train(spark, str(samples / "sf0.01"))
    rng = random.Random(1)
    real_names = {"The Corner Store", "NORTHERN WATER", "garden centre 24"}
    random_names = {
        "".join(rng.choices(string.ascii_letters, k=14)) for _ in range(500)
    }
    scored_df = score_names(
        make_df(
            spark,
            "merchant_name string",
            [[name] for name in real_names | random_names],
        ),
        model,
        50,
    )
    flagged = {row.merchant_name for row in flagged_names(scored_df).collect()}
    assert flagged <= random_names and len(flagged) > 0.95 * len(random_names)


def test_stored_model_is_retrained_only_when_corpus_changes(make_run):
    run = make_run({"documents": [{"text": "ab", "lang": "en"}]})
    assert (
        jobs.get_or_train_gibberish_model(run).inputFiles()
        == jobs.get_or_train_gibberish_model(run).inputFiles()
    )
    retrained = jobs.get_or_train_gibberish_model(
        make_run({"documents": [{"text": "cd", "lang": "en"}]})
    )
    assert collect_multiset(
        retrained.where("pair_count > 0"), "first_char", "second_char"
    ) == {("c", "d"): 1}


def test_sketches_include_late_arriving_data(make_run):
    jobs.load_card_sketches(make_run({"card_auths": [auth(5)]}).on(days_ago_date(1)))
    run = make_run({"card_auths": [auth(5), auth(3, token="T2"), auth(1, token="T3")]})
    assert jobs.load_card_sketches(run) == 2
    assert jobs.build_distinct_cards(run).first().cards_7d == 3


def test_incrementally_loaded_sketches_approximate_distinct_card_counts(make_run):
    rng = random.Random(2)
    transactions = [
        (f"M{int(rng.paretovariate(1))}", rng.randint(0, 100), rng.randrange(30_000))
        for _ in range(60_000)
    ]
    rows = [
        auth(age, token=f"T{card}", merchant_id=merchant)
        for merchant, age, card in transactions
    ]
    duplicate_rows = [row | {"as_of_date": days_ago_date(1)} for row in rows[:5000]]
    excluded_rows = [
        auth(token=None),
        auth(merchant_id=" "),
        auth(merchant_id="probed", trancode="AS"),
    ]
    run = make_run({"card_auths": rows + duplicate_rows + excluded_rows})
    for age in (6, 0, 0):
        jobs.load_card_sketches(run.on(days_ago_date(age)))
    actual = collect_by_key(jobs.build_distinct_cards(run), "merchant_id")

    activity_by_merchant = defaultdict(set)
    for merchant, age, card in transactions:
        if 1 <= age <= 90:
            activity_by_merchant[merchant].add((age, card))
    assert actual.keys() == activity_by_merchant.keys()
    for merchant, activity in activity_by_merchant.items():
        assert actual[merchant]["active_days"] == len({age for age, _ in activity})
        for days in (1, 7, 30, 60, 90):
            exact_count = len({card for age, card in activity if age <= days})
            assert actual[merchant][f"cards_{days}d"] == pytest.approx(
                exact_count, rel=0.03
            )


def test_approx_percentiles_are_within_rank_error_tolerance(spark, make_run):
    rng = random.Random(4)
    amounts = {
        "5411": rng.sample(range(-500, 10**6), 40_000),
        None: [3, 1, 2],
        "742": [0],
    }
    rows = [
        auth(1, amount, mcc=mcc) for mcc, values in amounts.items() for amount in values
    ]
    run = make_run(
        {"card_auths": [*rows, *rows[-9:], auth(1, None), auth(1, 9, trancode="MD")]}
    )
    actual = collect_by_key(
        queries.mcc_amount_percentiles_approx(spark, run.config.feed_folder), "mcc"
    )
    assert {mcc: row["auth_cnt"] for mcc, row in actual.items()} == {
        mcc: len(values) for mcc, values in amounts.items()
    }
    for mcc, values in amounts.items():
        for percentile in (50, 90, 99):
            rank = sorted(values).index(actual[mcc][f"amt_p{percentile}"]) + 1
            min_rank, max_rank = (
                (percentile / 100 + error) * len(values) for error in (-0.001, 0.001)
            )
            assert math.floor(min_rank) <= rank <= math.ceil(max_rank)
