"""Small, fully synthetic versions of all source tables for edge-case testing.

Values are sampled from short lists of boundary dates, misspellings, nulls and NaNs, producing
duplicate keys and ties. The data is skewed: one account has about a third of the transactions
and scores.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from propensa.functions.months import shift_month
from propensa.sources.schemas import SCHEMAS_BY_TABLE
from tests.builders import APRIL, MAY, NAN

CUSTOMERS = [1, 12, -4, 2**40, *range(100, 118)]
KEYS = [(cust_id, acct_num) for cust_id in CUSTOMERS for acct_num in (1, 3, 23)]
SKEWED_KEYS = KEYS + KEYS[:1] * (len(KEYS) // 2)

DAYS = [
    date.fromisoformat(day)
    for day in (
        "2018-11-30 2018-12-01 2019-03-15 2019-04-30 2019-05-01 2020-02-29 2020-04-30 2020-05-01 "
        "2020-11-01 2020-11-30 2021-01-31 2021-02-01 2021-03-31 2021-04-01 2021-04-30 2021-04-30 "
        "2021-05-01 2021-05-01 2021-05-10 2021-05-10 2021-05-31 2021-05-31 2021-06-01"
    ).split()
]
TEXTS = [None, "", " ", "a", "a", "A", "a ", "missing", "é", "é", "～", "\U0001f4f1"]
CLASSES = ["Accessories"] * 5 + [
    "ACCESSORIES",
    "Accessories ",
    "Accessory",
    "Device",
    None,
]
PRICE_TEXTS = [
    *(
        "19",
        " 19.99 ",
        "+19.99",
        "-19.99",
        "1999e-2",
        "1E+2",
        ".5",
        "5.",
        "0",
        "-0",
        "007",
    ),
    *(
        None,
        "",
        "  ",
        "n/a",
        "$19.99",
        "19,99",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        ".",
    ),
    *("1e", "1.2.3", "19\n", "\t19", "١٩", "1_000"),
]
PROBABILITIES = [0.0, 0.07, 0.29, 0.5, 0.5, 0.57, 0.58, 1.0, NAN, None]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write one Parquet file per table and return the output directory."""
    rng = random.Random(seed)
    tables = {
        "equip_txn": [_make_transaction(rng) for _ in range(2500)],
        "cust_account": [_make_account(rng) for _ in range(150)],
        "cust_snapshot": [_make_snapshot(rng) for _ in range(200)],
        "score_history": [_make_score(rng) for _ in range(900)],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
    tables["model_train"] = [
        _make_extract_row(rng, key, TEXTS[:-3] + TEXTS[-2:], 90) for key in KEYS
    ]
    tables["model_test"] = [_make_extract_row(rng, key, TEXTS, 120) for key in KEYS]
    tables["score_input"] = [
        {**_make_score(rng), **_make_extract_row(rng, key, TEXTS, 120)} for key in KEYS
    ]
    tables["holdout_scores"] = [
        row for key in KEYS for row in _make_holdout_rows(rng, key)
    ]
    tables["visits"] = [_make_visit(rng, index) for index in range(-40, 260)]
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS_BY_TABLE[name]))
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def _make_key_fields(key: tuple[int, int]) -> dict:
    return {"cust_id": key[0], "acct_num": key[1]}


def _make_transaction(rng: random.Random) -> dict:
    day = rng.choice(DAYS)
    return {
        **_make_key_fields(rng.choice(SKEWED_KEYS)),
        "pymnt_dt": rng.choice([day] * 15 + [None]),
        "rpt_mth": shift_month(day.replace(day=1), rng.choice([0] * 8 + [-1, 1, 3])),
        "fin_upg_flag": rng.choice(["Y", "Y", "N", "y", None]),
        "eqp_class_desc": rng.choice(CLASSES),
        "sls_dist_chnl_type_cd": rng.choice(["N", "N", "N", "n", "S", None]),
        "item_price_amt": rng.choice(
            [None, *map(Decimal, ("-30.00", "0", "1.01", "30.00"))]
        ),
        "net_sales": rng.choice([None, -1, 0, 1, 2]),
        "item_desc": rng.choice([*TEXTS, "long\n" * 1000]),
        "load_ts": datetime(day.year, day.month, day.day)
        + timedelta(rng.choice([0, 1, 1, 60])),
    }


def _make_account(rng: random.Random) -> dict:
    return {
        **_make_key_fields(rng.choice(KEYS[:-5])),
        "sor_id": rng.choice(["V", "V", "V", "v", "v", "V ", "X", None]),
        "home_area_cd": rng.choice(TEXTS),
        "acct_status_ind": rng.choice(["A"] * 8 + ["a", "I", None]),
        "acct_estb_dt": rng.choice([*DAYS[:18], None]),
        "acct_term_dt": rng.choice(DAYS + [None] * 20),
    }


def _make_snapshot(rng: random.Random) -> dict:
    month = shift_month(APRIL, rng.choice([-5, -2, -1, 0, 0, 1]))
    metric_columns = (
        "total_lines_on_acct",
        "acct_active_loan_cnt",
        "acct_tenure_mnths",
    )
    return {
        "cust_id": rng.choice(CUSTOMERS[:-2]),
        "rpt_mth": month,
        "base_mth": rng.choice([month, month, None]),
        **{name: rng.choice([None, -1, 0, 2]) for name in metric_columns},
    }


def _make_score(rng: random.Random) -> dict:
    return {
        **_make_key_fields(rng.choice(SKEWED_KEYS)),
        "sor_id": rng.choice(["V", "V", None]),
        "rpt_mth": rng.choice(
            [date(2021, 3, 31), date(2021, 4, 30), date(2021, 5, 31)] * 3
            + [date(2021, 8, 31)]
        ),
        "score_model_id": rng.choice(["acc_base_v1", "acc_trial_v2", "ACC_BASE_V1"]),
        "score_value": rng.choice([0.0, 1.0, None]),
        "score_decile": rng.choice([1, 5, 10, None]),
        "score_centile": rng.choice([1, 75, 76, None]),
        "area_cd": rng.choice(["K01", "K01", "K01", "k01", None]),
        "score_type": "P",
        "orig_score_value": rng.choice([*PROBABILITIES, -0.1, 1.5]),
        "high_score_ind": rng.choice(["Y", "N", "y", None]),
    }


def _make_extract_row(
    rng: random.Random, key: tuple[int, int], categories: list, max_recency: float
) -> dict:
    recency_columns = ("recency_acc_dig", "recency_dig_2yr", "acc_recency_mf")
    return {
        **_make_key_fields(key),
        **{
            name: rng.choice([None, NAN, 0.0, 1.5, 30.0, max_recency])
            for name in recency_columns
        },
        "freq_acc_upg_acc_2yrs": rng.choice([-1, 0, 1, 2, 9]),
        "tot_accsry_purchse": rng.choice([-3, 0, 1, 2, 3, 40]),
        "segment": rng.choice(categories),
        "device_family": rng.choice(categories),
        "acc_flag": rng.choice([1, 0, None]),
    }


def _make_holdout_rows(rng: random.Random, key: tuple[int, int]) -> list[dict]:
    label = rng.choice([1, 0, None])
    scores_by_model = {
        "smooth": ([0.0, rng.random()], label),
        "tied": (
            rng.choice([None, [], [0.3], *([0.0, p] for p in PROBABILITIES)]),
            label,
        ),
        "constant": ([0.5, 0.5], label),
        "no_buyers": ([0.0, rng.random()], None),
        "no_scores": (None, label),
    }
    return [
        {
            **_make_key_fields(key),
            "score_model_id": model_id,
            "probability": probabilities,
            "acc_flag": flag,
        }
        for model_id, (probabilities, flag) in scores_by_model.items()
    ]


def _make_visit(rng: random.Random, index: int) -> dict:
    columns = ("visit_device_type", "traffic_source", "browser_family", "area_cd")
    offset = timedelta(microseconds=rng.choice([-(10**12), -(10**12), -1, 0, 10**11]))
    return {
        "visit_id": index * 7,
        "visit_ts": datetime(MAY.year, MAY.month, MAY.day) + offset,
        "item_price_amt": rng.choice(PRICE_TEXTS),
        **{name: rng.choice(TEXTS) for name in columns},
        "landing_page": rng.choice(
            ["/", "/", None, "/x" * 1000 + str(rng.randrange(90))]
        ),
        "flag": rng.choice([1, 0, 0, 0]),
    }
