"""Test report queries on small inputs against hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from propensa.queries import (
    account_extracts,
    cohorts,
    evaluation,
    features,
    quality,
    validation,
    visits,
)
from tests.builders import (
    APRIL,
    JUNE,
    MAY,
    NAN,
    account,
    item,
    published,
    snapshot,
    make_upgrade,
    write_tables,
)
from tests.compare import assert_same_rows, rows

MARCH_END = date(2021, 3, 31)
APRIL_END = date(2021, 4, 30)
MAY_END = date(2021, 5, 31)
BASE, TRIAL = "acc_base_v1", "acc_trial_v2"
RUN = (BASE, MAY_END)

# In May, account 1 bought twice and account 2 made a return. None of the others counts as a buyer.
SALES = [
    *[item(1, "2021-05-01")] * 2,
    item(2, "2021-05-31", -10, net_sales=-1),
    item(3, "2021-05-09", rpt_mth=JUNE),
    item(3, "2021-05-09", sls_dist_chnl_type_cd="S"),
    item(4, "2021-05-09", eqp_class_desc="accessories"),
    item(4, "2021-06-01"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables, runs a query and collects its rows."""
    return lambda query, **tables: rows(query(spark, write_tables(tmp_path, **tables)))


def test_realized_lift_deduplicates_accounts_by_highest_decile(run):
    deciles = [(1, 2), (1, 9), (2, 9), (3, 9), (4, 2), (4, 2), (5, None)]
    scores = [published(cust_id, score_decile=decile) for cust_id, decile in deciles]
    scores.append(published(1, rpt_mth=APRIL_END))
    assert_same_rows(
        run(validation.realized_decile_lift, score_history=scores, equip_txn=SALES),
        [
            (*RUN, 9, 3, 2, 2 / 3, 2.0, 4),
            (*RUN, 2, 1, 0, 0.0, 0.0, 4),
            (BASE, APRIL_END, 5, 1, 0, 0.0, None, 1),
        ],
    )


def test_realized_metrics_give_ties_half_credit_and_use_exclusive_threshold(run):
    score_values = [
        (1, 0.1),
        (1, 0.9),
        (1, NAN),
        (2, 0.5),
        (3, 0.5),
        (4, 0.7),
        (5, None),
    ]
    scores = [
        published(cust_id, orig_score_value=value) for cust_id, value in score_values
    ]
    scores.append(published(1, rpt_mth=APRIL_END))
    assert_same_rows(
        run(validation.realized_model_metrics, score_history=scores, equip_txn=SALES),
        [
            (*RUN, 4, 2, 2.5 / 4, 0.5, 0.5, 0.5),
            (BASE, APRIL_END, 1, 0, None, 1.0, 0.0, 0.0),
        ],
    )


def test_high_score_capture_counts_any_exact_flag_match_and_keeps_null_area(run):
    flags = [(1, "N"), (1, "Y"), (2, "y"), (3, "Y"), (4, "Y")]
    scores = [published(cust_id, high_score_ind=flag) for cust_id, flag in flags]
    scores.append(published(3, area_cd=None, high_score_ind=None))
    assert_same_rows(
        run(
            validation.high_score_capture_by_area, score_history=scores, equip_txn=SALES
        ),
        [(*RUN, "K01", 4, 3, 2, 1, 1 / 2, 1 / 3), (*RUN, None, 1, 0, 0, 0, None, None)],
    )


def test_decile_agreement_requires_deciles_from_both_models_in_same_month(run):
    trial_deciles = [(1, 3), (1, 8), (3, 8), (2, None)]
    scores = [
        *(published(cust_id) for cust_id in (1, 1, 2, 3, 4)),
        *(
            published(cust_id, score_model_id=TRIAL, score_decile=decile)
            for cust_id, decile in trial_deciles
        ),
        published(4, score_model_id=TRIAL, rpt_mth=APRIL_END),
    ]
    actual = run(
        validation.model_decile_agreement, score_history=scores, equip_txn=SALES
    )
    assert actual == [(MAY_END, 5, 8, 2, 1)]


def test_top_accounts_breaks_ties_by_key_and_limits_to_twenty_per_area(run):
    scores = [
        *map(published, range(1, 26)),
        published(25, orig_score_value=0.9),
        published(0, orig_score_value=NAN),
        published(7, area_cd=None),
    ]
    assert run(validation.top_accounts_by_area, score_history=scores) == [
        (*RUN, None, 1, 7, 1, 0.25),
        (*RUN, "K01", 1, 25, 1, 0.9),
        *((*RUN, "K01", cust_id + 1, cust_id, 1, 0.25) for cust_id in range(1, 20)),
    ]


def test_score_audit_counts_each_violation_type(run):
    scores = [
        *[published(1, orig_score_value=0.5, score_value=1.0)] * 2,
        published(2, score_value=None, score_centile=76),
        published(3, orig_score_value=1.5, score_centile=75, high_score_ind="Y"),
        published(4, orig_score_value=NAN, score_centile=None),
        published(4, orig_score_value=1.0, score_value=1.0, high_score_ind=None),
    ]
    assert run(quality.score_table_audit, score_history=scores) == [
        (*RUN, 6, 4, 2, 3, 3, 3)
    ]


def test_population_funnel_requires_single_record_to_pass_all_rules(run):
    accounts = [
        account(1, acct_status_ind="a"),
        account(2, acct_estb_dt=MAY),
        account(2, acct_status_ind="I"),
        account(3, acct_term_dt=APRIL_END),
        account(4, sor_id="V "),
        account(5, sor_id="v", acct_term_dt=MAY),
        *[account(6)] * 2,
        account(7),
    ]
    snapshots = [snapshot(cust_id, 1, 1, 1) for cust_id in (1, 5, 6, 6)]
    snapshots.append(snapshot(7, 1, 1, 1, base_mth=None))
    transactions = [
        item(7, "2019-05-01"),
        item(5, "2019-04-30"),
        item(6, "2021-04-01", net_sales=0),
    ]
    tables = {
        "cust_account": accounts,
        "cust_snapshot": snapshots,
        "equip_txn": transactions,
    }
    assert run(quality.population_funnel, **tables) == list(
        enumerate([7, 6, 5, 4, 3, 2, 1], 1)
    )


def test_out_of_fold_encoding_excludes_own_fold(run):
    visit_values = [
        (0, "a", 1),
        (5, "a", 1),
        (1, "a", 0),
        (-3, None, 0),
        (3, "missing", 1),
        (4, "b", 0),
    ]
    records = [
        {"visit_id": visit_id, "visit_device_type": device, "flag": flag}
        for visit_id, device, flag in visit_values
    ]
    assert_same_rows(
        [row[:3] for row in run(visits.out_of_fold_encoding, visits=records)],
        [
            (0, 0, 0.0),
            (5, 0, 0.0),
            (1, 1, 1.0),
            (-3, 2, 1.0),
            (3, 3, 0.0),
            (4, 4, 3 / 5),
        ],
    )


def test_upsert_applies_late_arriving_purchases_only_to_revalidated_months(run):
    scores = [
        published(1, rpt_mth=end) for end in (MARCH_END, APRIL_END, APRIL_END, MAY_END)
    ]
    scores.append(published(2, rpt_mth=MARCH_END))
    transactions = [
        item(1, f"2021-0{month}-20", load_ts=datetime(2021, month + 1, 1))
        for month in (3, 4)
    ]
    transactions.append(item(2, "2021-03-20"))
    actual = run(
        validation.validation_history_upsert,
        score_history=scores,
        equip_txn=transactions,
    )
    assert [(row[0], row[3], row[-1]) for row in actual] == [
        (MARCH_END, 1, 0),
        (MARCH_END, 2, 1),
        (APRIL_END, 1, 1),
        (MAY_END, 1, 0),
    ]


def test_recency_excludes_transactions_paid_or_booked_on_or_after_run_date(run):
    in_store = {"sls_dist_chnl_type_cd": "S", "eqp_class_desc": "ACCESSORIES"}
    transactions = [
        *[item(1, "2021-04-30", fin_upg_flag="Y", **in_store)] * 2,
        item(1, "2021-04-21"),
        make_upgrade(1, "2021-04-26"),
        item(1, "2021-04-29", rpt_mth=MAY),
        item(2, "2019-04-30"),
        item(3, "2021-05-01", rpt_mth=APRIL),
    ]
    assert run(features.recency_frequency_features, equip_txn=transactions) == [
        (1, 1, 1, 10, 5, 3, 2),
        (2, 1, 732, 732, None, 0, 0),
    ]


def test_channels_are_filtered_independently_per_lookback_window(run):
    transactions = [
        item(1, "2021-02-01", 10),
        item(1, "2021-01-31", -4, net_sales=-1),
        item(1, "2020-05-01", None, sls_dist_chnl_type_cd=None, net_sales=2),
        item(1, "2019-05-01", 100),
        item(1, "2019-04-30", 1000),
    ]
    assert run(features.lookback_windows_all_channels, equip_txn=transactions) == [
        (1, 1, 3, 10, 1, 1),
        (1, 1, 12, 0, 2, 1),
        (1, 1, 24, 106, 3, 2),
    ]


def test_feature_mix_shift_distinguishes_missing_from_unseen_values(run):
    def make_records(*pairs):
        return [
            {
                "recency_acc_dig": days,
                "freq_acc_upg_acc_2yrs": n,
                "tot_accsry_purchse": n,
            }
            for days, n in pairs
        ]

    training = make_records((10.0, 0), (NAN, 0), (None, 2), (5.0, 9))
    scoring = make_records((10.0, -1), (11.0, 2))
    actual = run(
        account_extracts.feature_mix_shift, model_train=training, score_input=scoring
    )
    assert [
        row[1:]
        for row in actual
        if row[0] in ("freq_acc_upg_acc_2yrs", "recency_acc_dig")
    ] == [
        *[(0, 0, 1, 0.0, 50.0), (1, 2, 0, 50.0, 0.0), (3, 2, 1, 50.0, 50.0)],
        *[(0, 2, 0, 50.0, 0.0), (1, 2, 1, 50.0, 50.0), (2, 0, 1, 0.0, 50.0)],
    ]


def test_label_rates_report_labels_overridden_by_later_purchase(run):
    purchase_days = [(1, "10"), (2, "10"), (2, "11"), (3, "11"), (5, "10")]
    transactions = [
        make_upgrade(cust_id, "2021-05-10") for cust_id in (1, 1, 2, 3, 4, 5)
    ]
    transactions += [item(cust_id, f"2021-05-{day}") for cust_id, day in purchase_days]
    accounts = [*map(account, range(1, 5)), account(5, acct_term_dt=APRIL_END)]
    actual = run(
        cohorts.label_rates_by_month, equip_txn=transactions, cust_account=accounts
    )
    assert actual == [(MAY, 4, 3, 1, 1, 0.25)]


HOLDOUT = [
    {
        "cust_id": cust_id,
        "score_model_id": "m",
        "probability": [1 - p, p],
        "acc_flag": flag,
    }
    for cust_id, (p, flag) in enumerate(
        [(0.07, None), (0.5, 1), (0.5, 0), (0.9, 1), (NAN, 1)]
    )
]


def test_threshold_sweep_predicts_positive_at_or_above_threshold(run):
    actual = {
        row[1]: row[2:]
        for row in run(evaluation.threshold_sweep, holdout_scores=HOLDOUT)
    }
    assert sorted(actual) == list(range(101))
    assert actual[0] == actual[7] == (2, 2, 0, 0, 0.5, 1.0)
    assert actual[8] == actual[50] == (2, 1, 0, 1, 2 / 3, 1.0)
    assert actual[51] == actual[90] == (1, 0, 1, 2, 1.0, 0.5)
    assert actual[91] == (0, 0, 2, 2, 0.0, 0.0)


def test_gains_accumulate_from_highest_band(run):
    assert_same_rows(
        run(evaluation.cumulative_gains, holdout_scores=HOLDOUT),
        [
            ("m", 4, 1, 1, 0.25, 0.5, 2.0),
            ("m", 3, 2, 1, 0.75, 1.0, 4 / 3),
            ("m", 2, 1, 0, 1.0, 1.0, 1.0),
        ],
    )


def test_isotonic_calibration_pools_decreasing_rates_and_interpolates(run):
    # In ascending score order, April's purchase rates are 0, 1, 0 (two accounts) and 1.
    # The middle two violate monotonicity and are pooled to 1/3.
    april_scores = [
        (1, 0.1),
        (2, 0.3),
        (2, 0.0),
        (3, 0.5),
        (3, 0.5),
        (4, 0.5),
        (5, 0.9),
        (6, 1.5),
    ]
    may_scores = [
        (1, 0.0),
        (2, 0.2),
        (2, 0.1),
        (3, 0.4),
        (4, 0.7),
        (5, 1.0),
        (5, NAN),
        (6, None),
    ]
    scores = [
        *(
            published(cust_id, orig_score_value=p, rpt_mth=APRIL_END)
            for cust_id, p in april_scores
        ),
        *(published(cust_id, orig_score_value=p) for cust_id, p in may_scores),
        published(1, score_model_id="new"),
    ]
    transactions = [
        *(item(cust_id, "2021-04-05") for cust_id in (2, 5, 5, 6)),
        item(1, "2021-05-05"),
    ]
    expected = [
        (1, 0.0, 0.0),
        (2, 0.2, 1 / 6),
        (3, 0.4, 1 / 3),
        (4, 0.7, 2 / 3),
        (5, 1.0, 1.0),
    ]
    assert_same_rows(
        run(
            validation.score_calibration_job,
            score_history=scores,
            equip_txn=transactions,
        ),
        [
            ("new", 1, 1, 0.25, None),
            *((BASE, cust_id, 1, *pair) for cust_id, *pair in expected),
        ],
    )


def test_correlations_average_tied_ranks_and_are_null_when_undefined(run):
    values = [(1.0, 1.0, None), (2.0, 2.0, 0), (3.0, 4.0, 1), (None, float("inf"), 1)]
    records = [
        {
            "recency_acc_dig": a and a * 1e200,
            "recency_dig_2yr": b,
            "acc_recency_mf": 7.0,
            "freq_acc_upg_acc_2yrs": 0,
            "tot_accsry_purchse": 0,
            "acc_flag": flag,
        }
        for a, b, flag in values
    ]
    actual = run(account_extracts.feature_correlation, model_train=records)
    assert len(actual) == 15
    assert_same_rows(
        [row for row in actual if row[3:] != (None, None)],
        [
            ("acc_flag", "recency_acc_dig", 4, 1.5 / 2.75**0.5, 2 / 4.5**0.5),
            ("acc_flag", "recency_dig_2yr", 4, None, 2 / 5**0.5),
            ("recency_acc_dig", "recency_dig_2yr", 4, None, 0.9**0.5),
        ],
    )
