"""Tests for model training, held-out evaluation and point-in-time features."""

import numpy as np
import pandas as pd
import pytest

from cardgauge import tables
from cardgauge.auths.feed import AuthFeed
from cardgauge.cards.jobs import read_cross_reference
from cardgauge.claims.queries import store_cases_and_charges
from cardgauge.models import queries
from cardgauge.models.auth_fraud import build_labelled_examples, review_curve
from cardgauge.models.logistic import fit_logistic_regression
from tests.building import days_ago_date, auth, claims, make_df, make_account_feeds
from tests.comparing import assert_row_contains, collect_by_key, collect_rows


@pytest.mark.parametrize(
    ("labels", "probability"), [([True, True], 1.0), ([False], 0.0), ([], None)]
)
def test_single_class_or_empty_training_set_gives_constant_prediction(
    spark, labels, probability
):
    train_df = make_df(spark, "x double, claimed boolean", list(enumerate(labels)))
    assert (
        spark.range(1)
        .select(fit_logistic_regression(train_df, ["x"], "claimed", 0.005))
        .first()[0]
        == probability
    )


def test_classifier_auc_and_review_curve_on_held_out_data(spark, samples):
    scored_df = queries.auth_fraud_classifier(spark, str(samples / "sf0.01"))
    held_out = pd.DataFrame(collect_rows(scored_df.where("period = 'held_out'")))
    fraud_count = held_out.is_disputed.sum()
    ranks = held_out.fraud_probability.rank()
    roc_auc = (ranks[held_out.is_disputed].mean() - (fraud_count + 1) / 2) / (
        len(held_out) - fraud_count
    )
    assert fraud_count > 50 and roc_auc > 0.8
    for point in collect_rows(review_curve(scored_df)):
        reviewed = held_out[held_out.fraud_probability >= point["threshold"]]
        true_positives = reviewed[reviewed.is_disputed]
        assert_row_contains(
            point,
            reviewed_cnt=len(reviewed),
            caught_cnt=len(true_positives),
            caught_amt=float(sum(true_positives.tran_amount)),
        )
        assert_row_contains(
            point,
            review_recall=len(true_positives) / int(fraud_count),
            review_rate=len(reviewed) / len(held_out),
        )


def test_features_do_not_leak_future_data(make_run):
    late_arriving_auth = auth(12, 2, as_of_date=days_ago_date(10))
    same_day_auth = auth(10, 3, trancode="MD")
    feeds = make_account_feeds(1) | claims(("K1", "T1", 10, "06", 5))
    run = make_run(
        feeds
        | {
            "card_auths": [
                auth(11, 1),
                late_arriving_auth,
                same_day_auth,
                auth(10, 4),
                auth(9, 5),
            ]
        }
    )
    store_cases_and_charges(run)
    input_dfs = (
        read_cross_reference(run),
        run.stored(tables.CLAIM_CASES),
        run.stored(tables.CLAIM_CHARGES),
    )
    examples = collect_by_key(
        build_labelled_examples(AuthFeed.of(run), *input_dfs, run.day), "tran_amount"
    )
    assert_row_contains(
        examples[4],
        account_activity=float(np.log(2)),
        account_decline_rate=0.0,
        account_claim_rate=0.0,
    )
    assert_row_contains(
        examples[5],
        account_activity=float(np.log(4)),
        account_decline_rate=1 / 5,
        account_claim_rate=1 / 14,
    )
