"""Expected schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACCOUNT_KEY = {"cust_id": LongType(), "acct_num": LongType()}

_EXTRACT_FEATURES = {
    "recency_acc_dig": DoubleType(),
    "recency_dig_2yr": DoubleType(),
    "acc_recency_mf": DoubleType(),
    "freq_acc_upg_acc_2yrs": LongType(),
    "tot_accsry_purchse": LongType(),
    "segment": StringType(),
    "device_family": StringType(),
}

TRANSACTIONS = _table(
    **_ACCOUNT_KEY,
    pymnt_dt=DateType(),
    rpt_mth=DateType(),
    fin_upg_flag=StringType(),
    eqp_class_desc=StringType(),
    sls_dist_chnl_type_cd=StringType(),
    item_price_amt=DecimalType(18, 2),
    net_sales=LongType(),
    item_desc=StringType(),
    load_ts=TimestampNTZType(),
)

ACCOUNTS = _table(
    **_ACCOUNT_KEY,
    sor_id=StringType(),
    home_area_cd=StringType(),
    acct_status_ind=StringType(),
    acct_estb_dt=DateType(),
    acct_term_dt=DateType(),
)

SNAPSHOTS = _table(
    cust_id=LongType(),
    rpt_mth=DateType(),
    base_mth=DateType(),
    total_lines_on_acct=LongType(),
    acct_active_loan_cnt=LongType(),
    acct_tenure_mnths=LongType(),
)

SCORES = _table(
    sor_id=StringType(),
    **_ACCOUNT_KEY,
    rpt_mth=DateType(),
    score_model_id=StringType(),
    score_value=DoubleType(),
    score_decile=IntegerType(),
    score_centile=IntegerType(),
    area_cd=StringType(),
    score_type=StringType(),
    orig_score_value=DoubleType(),
    high_score_ind=StringType(),
)

LABELLED_EXTRACT = _table(**_ACCOUNT_KEY, **_EXTRACT_FEATURES, acc_flag=IntegerType())

SCORING_EXTRACT = _table(
    **_ACCOUNT_KEY,
    **_EXTRACT_FEATURES,
    sor_id=StringType(),
    area_cd=StringType(),
    score_model_id=StringType(),
    score_type=StringType(),
    rpt_mth=DateType(),
)

HOLDOUT_SCORES = _table(
    **_ACCOUNT_KEY,
    score_model_id=StringType(),
    probability=ArrayType(DoubleType()),
    acc_flag=IntegerType(),
)

VISITS = _table(
    visit_id=LongType(),
    visit_ts=TimestampNTZType(),
    item_price_amt=StringType(),
    visit_device_type=StringType(),
    traffic_source=StringType(),
    browser_family=StringType(),
    area_cd=StringType(),
    landing_page=StringType(),
    flag=IntegerType(),
)

SCHEMAS_BY_TABLE = {
    "equip_txn": TRANSACTIONS,
    "cust_account": ACCOUNTS,
    "cust_snapshot": SNAPSHOTS,
    "score_history": SCORES,
    "model_train": LABELLED_EXTRACT,
    "model_test": LABELLED_EXTRACT,
    "score_input": SCORING_EXTRACT,
    "holdout_scores": HOLDOUT_SCORES,
    "visits": VISITS,
}
