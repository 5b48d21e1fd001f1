"""Shared business rule definitions. String comparisons are exact unless noted otherwise."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa.functions.months import (
    in_month,
    is_report_month,
    month_of,
    not_ended_before,
)

ACCOUNT_KEYS = ("cust_id", "acct_num")
CHANNEL_COLUMN = "sls_dist_chnl_type_cd"
LABEL_COLUMN = "acc_flag"

# Codes used by the source systems and the score tables.
ACCESSORY_CLASS = "Accessories"
ONLINE_CHANNEL = "N"
FINANCED_UPGRADE = "Y"
ACTIVE_STATUS = "A"
MAIN_BILLING_SYSTEM = "V"
PROPENSITY_SCORE = "P"

LOOKBACK_MONTHS = 24


def is_upgrade() -> Column:
    """Match transactions that are part of a financed upgrade."""
    return F.col("fin_upg_flag") == FINANCED_UPGRADE


def is_online() -> Column:
    """Match transactions from the online sales channel."""
    return F.col(CHANNEL_COLUMN) == ONLINE_CHANNEL


def is_purchase() -> Column:
    """Match the prediction target: online accessory transactions, including returns."""
    return (F.col("eqp_class_desc") == ACCESSORY_CLASS) & is_online()


def is_accessory() -> Column:
    """Match accessories for *features*. Unlike the target, this ignores case and channel."""
    return F.lower("eqp_class_desc") == ACCESSORY_CLASS.lower()


def paid_and_booked_in(run_date: date) -> Column:
    """Match transactions both paid and booked in the month of ``run_date``."""
    return in_month("pymnt_dt", run_date) & is_report_month("rpt_mth", run_date)


def is_booked_in_payment_month() -> Column:
    """Match transactions booked in their payment month. Only these count towards a month."""
    return F.col("rpt_mth") == month_of("pymnt_dt")


def is_valid_snapshot() -> Column:
    """Match snapshot rows that belong to their month's customer base."""
    return F.col("base_mth").isNotNull()


def population_rules(run_date: date) -> list[Column]:
    """Return the scoring eligibility conditions, in reporting order.

    An account is scored only if a single one of its records meets all of them.
    """
    return [
        F.col("acct_status_ind") == ACTIVE_STATUS,
        F.col("acct_estb_dt") < run_date,
        not_ended_before("acct_term_dt", run_date),
        F.upper("sor_id") == MAIN_BILLING_SYSTEM,
    ]


@dataclass(frozen=True)
class Campaign:
    """Optional overrides for the training cohort, prediction target and scoring population.

    ``cohort`` and ``target`` are SQL predicates on a transaction, and ``population`` is one on an
    account record. They may reference any column of their table, and a null result counts as false.
    The date filters always apply as well, and the features are unaffected.
    """

    cohort: str | None = None
    target: str | None = None
    population: str | None = None

    def is_cohort(self) -> Column:
        """Match transactions that qualify their account for the monthly cohort."""
        return F.expr(self.cohort) if self.cohort else is_upgrade()

    def is_target(self) -> Column:
        """Match transactions that count as the prediction target."""
        return F.expr(self.target) if self.target else is_purchase()

    def is_scored(self, run_date: date) -> Column:
        """Match records that qualify their account for scoring on ``run_date``."""
        is_active, is_opened, is_not_closed, is_main_system = population_rules(run_date)
        population_filter = (
            F.expr(self.population) if self.population else is_active & is_main_system
        )
        return population_filter & is_opened & is_not_closed
