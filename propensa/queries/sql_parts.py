"""SQL fragments and subqueries shared by the reference queries.

They use window functions and correlated subqueries where the library uses aggregations, so the
two implementations are unlikely to share a bug.
"""

RUN_MONTH_FILTER = (
    "pymnt_dt BETWEEN '2021-05-01' AND '2021-05-31' AND rpt_mth = '2021-05-01'"
)
BOOKED_IN_PAYMENT_MONTH = "rpt_mth = date_trunc('month', pymnt_dt)"
PURCHASE_FILTER = "eqp_class_desc = 'Accessories' AND sls_dist_chnl_type_cd = 'N'"

LOOKBACK_FILTER = """
    lower(eqp_class_desc) = 'accessories'
    AND pymnt_dt >= '2019-05-01' AND pymnt_dt < '2021-05-01' AND rpt_mth < '2021-05-01'"""

AMOUNT_AGGREGATES = """
    count(*) AS n_rows,
    sum(coalesce(item_price_amt, 0))::DECIMAL(28, 2) AS revenue,
    sum(coalesce(net_sales, 0))::BIGINT AS units"""

BUYERS = f"""(
    SELECT rpt_mth, cust_id, acct_num, pymnt_dt, 1 AS accessory
    FROM equip_txn WHERE {BOOKED_IN_PAYMENT_MONTH} AND {PURCHASE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY rpt_mth, cust_id, acct_num ORDER BY pymnt_dt DESC) = 1
)"""

COHORTS = f"""(
    SELECT u.*, CASE WHEN b.pymnt_dt = u.pymnt_dt THEN 1 END AS acc_flag,
           coalesce(b.accessory, 0) AS any_day_flag
    FROM (
        SELECT cust_id, acct_num, pymnt_dt, rpt_mth
        FROM equip_txn t
        WHERE {BOOKED_IN_PAYMENT_MONTH} AND fin_upg_flag = 'Y' AND EXISTS (
            SELECT 1 FROM cust_account a
            WHERE a.cust_id = t.cust_id AND a.acct_num = t.acct_num
              AND (a.acct_term_dt IS NULL OR a.acct_term_dt >= t.rpt_mth))
        QUALIFY row_number() OVER (
            PARTITION BY rpt_mth, cust_id, acct_num ORDER BY pymnt_dt DESC) = 1
    ) u LEFT JOIN {BUYERS} b USING (rpt_mth, cust_id, acct_num)
)"""

POPULATION = """(
    SELECT DISTINCT cust_id, acct_num, sor_id, home_area_cd AS area_cd
    FROM cust_account
    WHERE acct_status_ind = 'A' AND upper(sor_id) = 'V' AND acct_estb_dt < '2021-05-01'
      AND (acct_term_dt IS NULL OR acct_term_dt > '2021-04-30')
)"""

SNAPSHOTS = """(
    SELECT cust_id, rpt_mth, coalesce(total_lines_on_acct, 0) AS lines,
           coalesce(acct_active_loan_cnt, 0) AS loans, coalesce(acct_tenure_mnths, 0) AS tenure
    FROM cust_snapshot WHERE base_mth IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cust_id, rpt_mth ORDER BY lines DESC, loans DESC, tenure DESC) = 1
)"""

CHANNEL_TOTALS = f"""(
    SELECT cust_id, acct_num, sls_dist_chnl_type_cd, {AMOUNT_AGGREGATES}
    FROM equip_txn WHERE {LOOKBACK_FILTER} GROUP BY ALL
)"""

# Join the five features onto a `base` table, which must have run_date, cust_id and acct_num.
BASE_WITH_FEATURES = f"""(
    SELECT b.*, coalesce(s.lines, 0) AS total_lines_on_acct,
           coalesce(s.loans, 0) AS acct_active_loan_cnt, coalesce(s.tenure, 0) AS acct_tenure_mths,
           coalesce(c.revenue, 0)::DECIMAL(28, 2) AS rev_last_2yr_purchase,
           coalesce(c.units, 0) AS tot_accssry_purchase
    FROM base b
    LEFT JOIN {SNAPSHOTS} s ON s.cust_id = b.cust_id AND s.rpt_mth = b.run_date - INTERVAL 1 MONTH
    LEFT JOIN (
        SELECT * FROM (
            SELECT run_date, cust_id, acct_num, sls_dist_chnl_type_cd, {AMOUNT_AGGREGATES}
            FROM base JOIN equip_txn t USING (cust_id, acct_num)
            WHERE lower(eqp_class_desc) = 'accessories' AND t.rpt_mth < run_date
              AND t.pymnt_dt >= run_date - INTERVAL 24 MONTH AND t.pymnt_dt < run_date
            GROUP BY ALL
        ) WHERE units > 0
        QUALIFY row_number() OVER (
            PARTITION BY run_date, cust_id, acct_num ORDER BY revenue DESC, units DESC) = 1
    ) c ON c.run_date = b.run_date AND c.cust_id = b.cust_id AND c.acct_num = b.acct_num
)"""

# All published scores, with a flag for whether the account made a purchase in the scoring month.
SCORE_OUTCOMES = f"""(
    SELECT s.*, coalesce(b.accessory, 0) AS bought
    FROM score_history s LEFT JOIN {BUYERS} b
      ON b.cust_id = s.cust_id AND b.acct_num = s.acct_num
     AND b.rpt_mth = date_trunc('month', s.rpt_mth)
)"""

# Holdout rows with predicted probability p and binary label y, excluding null or NaN probabilities.
HOLDOUT = """(
    SELECT score_model_id, cust_id, acct_num, probability[2] AS p, coalesce(acc_flag, 0) AS y
    FROM holdout_scores WHERE NOT isnan(probability[2])
)"""

PRICE = r"""CASE
    WHEN regexp_full_match(
        trim(item_price_amt, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
     AND isfinite(TRY_CAST(trim(item_price_amt, ' ') AS DOUBLE))
    THEN TRY_CAST(trim(item_price_amt, ' ') AS DOUBLE) END"""

# Visits with parsed prices (null if missing or invalid) and null categories filled with 'missing'.
CLEAN_VISITS = f"""(
    SELECT visit_id, visit_ts, {PRICE} AS price,
           coalesce(visit_device_type, 'missing') AS visit_device_type,
           coalesce(traffic_source, 'missing') AS traffic_source,
           coalesce(browser_family, 'missing') AS browser_family,
           coalesce(area_cd, 'missing') AS area_cd,
           coalesce(landing_page, 'missing') AS landing_page, flag
    FROM visits
)"""
