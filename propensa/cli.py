"""Run one of the monthly propensity jobs. Tables are given as DATABASE.TABLE."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from propensa.jobs import (
    boosted_model,
    calibration,
    feature_table,
    forest_model,
    training_set,
    upkeep,
    validation,
)
from propensa.jobs.forest_model import Tuning
from propensa.jobs.monthly_cycle import MonthlyCycle
from propensa.jobs.quality_reports import PREDICTION
from propensa.ml.bundle import PROBABILITY, load_model, get_feature_spec
from propensa.ml.forest import Seeds
from propensa.ml.relevance import feature_importance
from propensa.ml.spec import ACCOUNT_EXTRACT_SPEC, VISITS_SPEC, FeatureSpec
from propensa.ml.tuning import Grid
from propensa.plans.rules import Campaign
from propensa.reporting import Reports
from propensa.session import build_session
from propensa.sources import schemas
from propensa.sources.catalog import Table, read_table
from propensa.sources.files import read_parquet, write_parquet
from propensa.sources.warehouse import Warehouse
from propensa.streaming import transactions as transaction_streams
from propensa.streaming.feeds import read_file_stream
from propensa.streaming.scoring import append_scores


def build_training_set(
    spark: SparkSession,
    transactions: Table,
    accounts: Table,
    snapshots: Table,
    run_date: date,
    output: str,
    campaign: Campaign = Campaign(),
) -> None:
    """Write one month's labelled training set to a new Parquet directory."""
    warehouse = Warehouse.from_tables(spark, transactions, accounts, snapshots)
    training_set.build_training_set(warehouse, run_date, output, campaign=campaign)


def backfill_training_sets(
    spark: SparkSession, source_database: str, output: str
) -> None:
    """Backfill monthly training sets that are missing or whose input has changed."""
    training_set.backfill_training_sets(
        Warehouse.in_database(spark, source_database), output
    )


def rerun_cohort(
    spark: SparkSession, source_database: str, run_date: date, output: Table
) -> None:
    """Write a month's labelled cohort, or overwrite the existing one and count the changes."""
    warehouse = Warehouse.in_database(spark, source_database)
    table_exists = spark.catalog.tableExists(str(output))
    job = training_set.rerun_cohort if table_exists else training_set.store_cohort
    job(warehouse.transactions, warehouse.accounts, run_date, output)


def backfill_features(
    spark: SparkSession, source_database: str, first: date, last: date, output: Table
) -> None:
    """Backfill scoring features for a range of past run dates into one table."""
    warehouse = Warehouse.in_database(spark, source_database)
    feature_table.backfill_feature_table(warehouse, first, last, output)


def train_boosted(
    spark: SparkSession,
    training: str,
    model_path: str,
    categorical: Sequence[str] = (),
    numeric: Sequence[str] = (),
    binned: Sequence[str] = (),
    label: str = ACCOUNT_EXTRACT_SPEC.label,
    keys: Sequence[str] = ACCOUNT_EXTRACT_SPEC.keys,
) -> None:
    """Train the boosted model on labelled Parquet data and save it with its feature spec.

    Specify a binned column with its bin edges, as COLUMN=0,1,2. If no feature columns are given,
    those of the standard account extract are used.
    """
    spec = _build_feature_spec(
        ACCOUNT_EXTRACT_SPEC, keys, label, categorical, numeric, binned
    )
    schema = schemas.LABELLED_EXTRACT if spec == ACCOUNT_EXTRACT_SPEC else None
    boosted_model.train_boosted_model(
        read_parquet(spark, training, schema), model_path, spec
    )


def evaluate_boosted(
    spark: SparkSession, test: str, model_path: str, training: str = ""
) -> None:
    """Evaluate a saved boosted model on held-out data and, optionally, its training data."""
    training_df = read_parquet(spark, training) if training else None
    boosted_model.evaluate_boosted_model(
        read_parquet(spark, test), model_path, training_df
    )


def explain_boosted(
    spark: SparkSession, test: str, model_path: str, seed: int = 1
) -> None:
    """Report feature importance for a saved boosted model."""
    importance_df = feature_importance(
        load_model(spark, model_path), read_parquet(spark, test), seed
    )
    Reports().add_summary(
        "importance", importance_df.orderBy("auc_drop", ascending=False)
    )


def train_forest(
    spark: SparkSession,
    visits: str,
    model_path: str,
    categorical: Sequence[str] = (),
    numeric: Sequence[str] = (),
    label: str = VISITS_SPEC.label,
    keys: Sequence[str] = VISITS_SPEC.keys,
    max_depth: Sequence[int] = Grid.max_depth,
    min_leaf: Sequence[int] = Grid.min_leaf,
    min_split: Sequence[int] = Grid.min_split,
    n_trees: Sequence[int] = Grid.n_trees,
    folds: int = Tuning.n_folds,
    split_seed: int = Seeds.split,
    smote_seed: int = Seeds.smote,
    fold_seed: int = Seeds.folds,
    forest_seed: int = Seeds.forest,
    search_rows: int = Tuning.search_rows,
    refit_rows: int = Tuning.refit_rows,
    encode_once: bool = False,
) -> None:
    """Tune, train, evaluate and save the random forest on Parquet visit data.

    For the maximum depth and the search and refit row limits, 0 means unlimited.
    """
    tuning = Tuning(
        Grid([depth or None for depth in max_depth], min_leaf, min_split, n_trees),
        folds,
        Seeds(split_seed, smote_seed, fold_seed, forest_seed),
        leakage_safe=not encode_once,
        search_rows=search_rows or None,
        refit_rows=refit_rows or None,
    )
    spec = _build_feature_spec(VISITS_SPEC, keys, label, categorical, numeric)
    visits_df = read_parquet(
        spark, visits, schemas.VISITS if spec == VISITS_SPEC else None
    )
    forest_model.train_forest_model(visits_df, model_path, spec, tuning)


def score_visits(
    spark: SparkSession, visits: str, model_path: str, output: str
) -> None:
    """Score raw Parquet visit data with a saved forest and write to a new Parquet directory."""
    model = load_model(spark, model_path)
    scored_df = forest_model.predict(model, read_parquet(spark, visits))
    write_parquet(
        scored_df.select(*get_feature_spec(model).keys, PROBABILITY, PREDICTION), output
    )


def update_history(
    spark: SparkSession, scores: Table, transactions: Table, history: Table
) -> None:
    """Validate every month in a score table and write the results to the history table."""
    scores_df = read_table(spark, scores, schemas.SCORES)
    validation.update_validation_history(
        scores_df, _read_transactions(spark, transactions), history
    )


def monthly_cycle(
    spark: SparkSession,
    run_date: date,
    model_id: str,
    source_database: str,
    output_database: str,
    folder: str,
    restart: bool = False,
    campaign: Campaign = Campaign(),
) -> None:
    """Run the full monthly pipeline, resuming an incomplete run unless --restart is set."""
    locations = source_database, output_database, folder
    MonthlyCycle(run_date, model_id, *locations, campaign=campaign).run(
        spark, restart=restart
    )


def screen_transactions(
    spark: SparkSession, transactions: Table, accounts: Table, quarantine: str
) -> None:
    """Quarantine transactions that fail data quality checks and count them by month and reason."""
    source_dfs = read_table(spark, transactions), read_table(spark, accounts)
    result = upkeep.screen_transactions(*source_dfs, quarantine)
    result.reports.add_summary("transactions", result.data.orderBy("rpt_mth", "status"))


def screen_prices(
    spark: SparkSession, visits: str, quarantine: str, strict: bool = False
) -> None:
    """Quarantine visits with a non-numeric price."""
    upkeep.screen_prices(
        read_parquet(spark, visits, schemas.VISITS), quarantine, strict
    )


def archive(spark: SparkSession, transactions: Table, output: Table) -> None:
    """Archive transactions to a compact ORC table and reconcile it with the source."""
    upkeep.archive_transactions(_read_transactions(spark, transactions), output)


def roll_totals(
    spark: SparkSession, transactions: Table, first: date, last: date, folder: str
) -> None:
    """Incrementally update the stored lookback totals through the last run date."""
    upkeep.update_rolling_channel_totals(
        _read_transactions(spark, transactions), first, last, folder
    )


def stream_buyers(
    spark: SparkSession, landing: str, output: str, every: str = ""
) -> None:
    """Update each month's buyers by streaming transaction files from a landing directory."""
    transaction_streams.maintain_buyers(
        _read_transaction_stream(spark, landing), output, every
    )


def stream_totals(
    spark: SparkSession, landing: str, output: str, every: str = ""
) -> None:
    """Update monthly channel totals from a stream of transaction files."""
    transaction_streams.maintain_channel_totals(
        _read_transaction_stream(spark, landing), output, every
    )


def stream_labels(
    spark: SparkSession, landing: str, accounts: Table, output: str, every: str = ""
) -> None:
    """Update each month's cohort labels from a stream of transaction files."""
    accounts_df = read_table(spark, accounts, schemas.ACCOUNTS)
    transaction_streams.maintain_labels(
        _read_transaction_stream(spark, landing), accounts_df, output, every
    )


def stream_outcomes(
    spark: SparkSession,
    landing: str,
    scores: Table,
    run_date: date,
    output: str,
    every: str = "",
) -> None:
    """Update a month's buyer counts per score decile from a stream of transaction files."""
    stream_df = _read_transaction_stream(spark, landing)
    scores_df = read_table(spark, scores, schemas.SCORES)
    transaction_streams.maintain_decile_outcomes(
        stream_df, scores_df, run_date, output, every
    )


def stream_scores(
    spark: SparkSession, landing: str, model_path: str, output: str, every: str = ""
) -> None:
    """Score account feature files as they arrive in a landing directory."""
    stream_df = read_file_stream(spark, landing, schemas.SCORING_EXTRACT)
    append_scores(stream_df, model_path, output, every)


# Each command's options are generated from its function's parameters, excluding the SparkSession.
COMMANDS: dict[str, Callable[..., object]] = {
    "monthly-cycle": monthly_cycle,
    "training-set": build_training_set,
    "feature-table": feature_table.build_feature_table,
    "train-boosted": train_boosted,
    "evaluate-boosted": evaluate_boosted,
    "explain-boosted": explain_boosted,
    "publish-scores": boosted_model.publish_scores,
    "calibrate-scores": calibration.calibrate_scores,
    "attach-outcomes": validation.attach_outcomes,
    "validate": validation.validate_last_month,
    "train-forest": train_forest,
    "score-visits": score_visits,
    "backfill-training-sets": backfill_training_sets,
    "backfill-features": backfill_features,
    "rerun-cohort": rerun_cohort,
    "update-history": update_history,
    "screen-transactions": screen_transactions,
    "screen-prices": screen_prices,
    "archive": archive,
    "roll-totals": roll_totals,
    "stream-buyers": stream_buyers,
    "stream-totals": stream_totals,
    "stream-labels": stream_labels,
    "stream-outcomes": stream_outcomes,
    "stream-scores": stream_scores,
}

OPTION_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-01"},
    Table: {"type": Table.parse, "metavar": "DATABASE.TABLE"},
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"type": str.lower, "nargs": "+", "metavar": "COLUMN"},
}

# Each Campaign field is exposed as a separate CLI option.
CAMPAIGN_FIELDS = [field.name for field in fields(Campaign)]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="propensa", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if type_hints[parameter.name] is Campaign:
                for field_name in CAMPAIGN_FIELDS:
                    subparser.add_argument(f"--{field_name}", metavar="SQL_CONDITION")
                continue
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=None if is_required else parameter.default,
                **OPTION_KWARGS_BY_TYPE[type_hints[parameter.name]],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, logging its reports."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if CAMPAIGN_FIELDS[0] in options:
        options["campaign"] = Campaign(*map(options.pop, CAMPAIGN_FIELDS))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"propensa {command}")
    COMMANDS[command](spark, **options)
    for query in spark.streams.active:
        query.awaitTermination()


def _build_feature_spec(
    default_spec: FeatureSpec,
    keys: Sequence[str],
    label: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    binned: Sequence[str] = (),
) -> FeatureSpec:
    bin_edges = {}
    for name, _, raw_edges in (option.partition("=") for option in binned):
        if not raw_edges:
            raise ValueError(
                f"The binned column {name} needs edges, as in {name}=0,1,2."
            )
        bin_edges[name] = sorted(map(float, raw_edges.split(",")))
    spec = replace(default_spec, keys=tuple(keys), label=label.lower())
    if categorical or numeric or binned:
        return replace(spec, categorical=categorical, binned=bin_edges, numeric=numeric)
    return spec


def _read_transactions(spark: SparkSession, table: Table) -> DataFrame:
    return read_table(spark, table, schemas.TRANSACTIONS)


def _read_transaction_stream(spark: SparkSession, landing: str) -> DataFrame:
    return read_file_stream(spark, landing, schemas.TRANSACTIONS)
