"""Ingest, profile, label and classify daily weather-station data on Spark."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.geo import STUDY_AREA, BoundingBox
from isohyet.functions.randomness import SEED
from isohyet.jobs import (
    delivery,
    evaluation,
    forecasting,
    ingest,
    labelling,
    profile,
    scoring,
    training,
)
from isohyet.models.learners import BoostedTrees, Forest
from isohyet.operators import events
from isohyet.operators.evaluation import labelled_predictions
from isohyet.operators.examples import FOLDS, TEST_FRACTION, class_distribution
from isohyet.plans.catalog import QUERIES
from isohyet.session import build_session
from isohyet.sources import text_files
from isohyet.sources.parquet import KeyedTable, write_table
from isohyet.sources.tables import (
    read_station_days,
    read_table,
    stream_table,
    table_path,
)
from isohyet.streaming import alerts, readings
from isohyet.streaming.scoring import start_scoring
from isohyet.streaming.sinks import await_termination

Options = argparse.Namespace

LABEL_RULE_PRESETS = {
    "drought-first": events.DROUGHT_FIRST,
    "cold-first": events.COLD_FIRST,
    "lasting": events.LASTING_EVENTS,
}
SCORING_JOBS = {
    "requests": scoring.score_requests,
    "batches": scoring.score_batches,
    "days": scoring.score_station_days,
}


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Turn landed yearly CSV files and the station file into Parquet tables."""
    arguments = spark, options.years, options.input, options.output
    if options.incremental:
        return ingest.ingest_incrementally(*arguments, force=options.force)
    return ingest.ingest(*arguments)


def _store(spark: SparkSession, options: Options) -> DataFrame:
    """Store an archive, its stations and its features in the form that `merge` updates."""
    observations = read_table(spark, options.input, "observations")
    stations = delivery.store_stations(
        read_table(spark, options.input, "stations"), options.output
    )
    archive = delivery.store_archive(observations, options.output)
    return delivery.store_features(archive, stations, options.output)


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert a landed delivery into the tables that `store` has written."""
    folders = options.input, options.output
    return delivery.apply_delivery(spark, options.years, *folders, options.name)


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Write the changes that wait beside a merged or streamed table into its Parquet files."""
    table = KeyedTable.open(spark, options.path)
    table.compact()
    return table.read()


def _profile(spark: SparkSession, options: Options) -> DataFrame:
    """Write the reports on the whole archive or on an area."""
    if options.scope == "archive":
        return profile.profile_archive(spark, options.input, options.output)
    return profile.profile_area(
        spark, options.input, options.output, BoundingBox(*options.box)
    )


def _resolve_label_rules(
    options: Options, default: events.LabelRules
) -> events.LabelRules:
    return LABEL_RULE_PRESETS.get(options.rules, default).with_percentiles(
        *options.percentiles
    )


def _label(spark: SparkSession, options: Options) -> DataFrame:
    """Write the labelled feature table of an area."""
    box = BoundingBox(*options.box)
    rules = _resolve_label_rules(options, events.DROUGHT_FIRST)
    labelled = labelling.label_archive(spark, options.input, options.output, box, rules)
    return class_distribution(labelled)


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train, evaluate and save event classifiers."""
    folders = (spark, options.input, options.output)
    balanced = options.model == "balanced"
    forest = Forest(trees=options.trees, depth=options.depth, seed=options.seed)
    boosted = BoostedTrees(
        options.rounds, options.depth, options.learning_rate, seed=options.seed
    )
    rules = _resolve_label_rules(
        options, events.COLD_FIRST if balanced else events.DROUGHT_FIRST
    )
    setup = training.Setup(
        rules,
        options.with_region,
        options.test_share,
        options.seed,
        options.max_fit_rows,
    )
    if balanced:
        return training.train_balanced(
            *folders, boosted, options.folds, setup
        ).performance
    if options.model == "multi-source":
        return training.train_multi_source(*folders, forest, setup).performance
    learners = (options.model == "compare", forest, boosted)
    box = BoundingBox(*options.box)
    return training.train_from_archive(
        *folders, *learners, options.folds, box, setup
    ).performance


def _forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast each station's next day, and test the forecasts on the latest days."""
    rules = _resolve_label_rules(options, events.DROUGHT_FIRST)
    result = forecasting.forecast_next_day(
        spark, options.input, options.output, rules=rules, test_share=options.test_share
    )
    return result.performance


def _evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Write the reports on the models in the score log."""
    cases = labelled_predictions(read_table(spark, options.input, "model_scores"))
    return evaluation.evaluate_models(cases, options.output, with_tables=True)


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Answer requests, JSON batches or daily records with a saved bundle."""
    return SCORING_JOBS[options.kind](
        spark, options.bundle, options.input, options.output
    )


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a table current as files arrive in the input folder."""
    source = options.input
    target = (options.output, options.every)
    match options.table:
        case "observations":
            stations = text_files.read_station_file(
                spark, f"{source}/{text_files.STATION_FILE}"
            )
            folders = source, options.output
            landed = text_files.stream_observation_files(spark, *folders, options.form)
            live = [readings.start_ingest(landed, stations, *target)]
        case "monthly-summary":
            arriving = stream_table(spark, source, "observations")
            live = [readings.start_monthly_summary(arriving, *target)]
        case "station-days":
            arriving = stream_table(spark, source, "observations")
            live = [readings.start_station_days(arriving, *target)]
        case "spell-alerts":
            thresholds = alerts.load_or_compute_thresholds(
                read_station_days(spark, source), options.output
            )
            arriving = stream_table(spark, source, "station_days")
            live = [alerts.start_spell_alerts(arriving, thresholds, *target)]
        case _:
            arriving = stream_table(spark, source, "score_requests")
            live = start_scoring(arriving, options.bundle, *target)
    return await_termination(*live)[0]


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query and store its result as a table of that name."""
    result = QUERIES[options.name](spark, options.input)
    return write_table(result, table_path(options.output, options.name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isohyet", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *kind: str, **details) -> argparse.ArgumentParser:
        """A command named after its function, with an optional first argument and two folders."""
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if kind:
            added.add_argument(*kind, **details)
        added.add_argument(
            "input", help="the data folder, or the landing folder of a delivery"
        )
        added.add_argument("output", help="the folder to write to")
        return added

    ingesting = command(_ingest)
    ingesting.add_argument(
        "--incremental", action="store_true", help="only new or changed files"
    )
    ingesting.add_argument(
        "--force", action="store_true", help="count the given years as changed"
    )
    command(_store)
    merging = command(_merge)
    merging.add_argument(
        "--name", default="delivery", help="under which to log the changes"
    )
    for by_year in (ingesting, merging):
        by_year.add_argument("--years", type=int, nargs="+", required=True)

    compacting = commands.add_parser(
        "compact", help=_compact.__doc__, description=_compact.__doc__
    )
    compacting.add_argument("path", help="the table, such as tables/features.parquet")
    compacting.set_defaults(run=_compact)

    profiling = command(_profile, "scope", choices=["archive", "area"])
    labels = command(_label)
    fits = command(
        _train, "model", choices=["forest", "compare", "balanced", "multi-source"]
    )
    fits.add_argument("--trees", type=int, default=Forest.trees)
    fits.add_argument("--rounds", type=int, default=BoostedTrees.rounds)
    fits.add_argument("--depth", type=int, default=BoostedTrees.depth)
    fits.add_argument("--learning-rate", type=float, default=BoostedTrees.learning_rate)
    fits.add_argument(
        "--folds", type=int, default=FOLDS, help="0 skips cross-validation"
    )
    fits.add_argument("--seed", type=int, default=SEED)
    fits.add_argument(
        "--with-region", action="store_true", help="use the region as a feature"
    )
    fits.add_argument(
        "--max-fit-rows", type=int, help="fit on a stratified sample of this size"
    )
    forecasts = command(_forecast)
    for testing in (fits, forecasts):
        testing.add_argument("--test-share", type=float, default=TEST_FRACTION)
    for by_rules in (labels, fits, forecasts):
        by_rules.add_argument("--rules", choices=LABEL_RULE_PRESETS)
        by_rules.add_argument(
            "--percentiles",
            type=float,
            nargs=4,
            default=[100 * event.percentile for event in events.EVENTS],
            metavar=("drought", "flood", "heat", "cold"),
        )
    for by_area in (profiling, labels, fits):
        by_area.add_argument(
            "--box",
            type=float,
            nargs=4,
            default=STUDY_AREA,
            metavar=BoundingBox._fields,
        )

    command(_evaluate)
    command(_score, "kind", choices=SCORING_JOBS).add_argument(
        "--bundle", required=True
    )
    tables = [
        "observations",
        "monthly-summary",
        "station-days",
        "spell-alerts",
        "responses",
    ]
    streams = command(_stream, "table", choices=tables)
    streams.add_argument(
        "--every", help="such as '10 minutes'; by default, catch up and stop"
    )
    streams.add_argument("--bundle", help="the saved model that gives the responses")
    streams.add_argument(
        "--form",
        choices=[".csv", ".csv.gz"],
        default=".csv",
        help="of years that land meanwhile",
    )
    command(_query, "name", choices=QUERIES, metavar="name", help="one of: %(choices)s")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "table", None) == "responses" and not options.bundle:
        parser.error("streaming responses needs --bundle")
    if options.run is _store and os.path.abspath(options.input) == os.path.abspath(
        options.output
    ):
        parser.error(
            "store would overwrite the tables that it reads; give another output folder"
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("isohyet").setLevel(logging.INFO)
    options.run(build_session("isohyet"), options).show(10)
