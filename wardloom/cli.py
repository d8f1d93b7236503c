"""Command-line interface. Run as `python -m wardloom --workspace FOLDER COMMAND` or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wardloom.functions.png import decode_grey_png
from wardloom.models.candidates import TRAINERS
from wardloom.models.detector import BrightRegion
from wardloom.operators.registry import get_active_entries
from wardloom.operators.triggers import feedback_trigger
from wardloom.plans import (
    detector,
    feedback,
    loading,
    onboarding,
    pictures,
    promotion,
    retraining,
    scoring,
    setup,
    training,
)
from wardloom.schemas import VERDICTS, to_ddl
from wardloom.session import build_session
from wardloom.sources.archives import scan_archives
from wardloom.sources.workspace import Workspace
from wardloom.streaming import consumers, producers
from wardloom.streaming.runner import finish
from wardloom.streaming.topics import FolderBroker, KafkaBroker
from wardloom.use_cases import DETECTION, TabularUseCase

_TRIGGERS = {
    "feedback": retraining.on_feedback,
    "count": retraining.on_count,
    "now": retraining.on_demand,
}

Arguments = argparse.Namespace


def load(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Bulk-load the delimited or zipped files that are new into the feature store."""
    use_case = _get_use_case(workspace, arguments)
    path = arguments.path
    setup.create_tables(workspace, use_case)
    if arguments.zipped:
        loaded_df = loading.load_zipped_files(
            workspace, use_case, scan_archives(workspace.spark, path)
        )
    elif arguments.names:
        loaded_df = loading.load_headerless_files(
            workspace, use_case, path, arguments.names
        )
    else:
        loaded_df = loading.load_delimited_files(
            workspace, use_case, path, arguments.separator
        )
    return loaded_df.groupBy("outcome").count().orderBy("outcome")


def onboard(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Start a new use case from zipped CSV files whose columns are not declared anywhere."""
    archives = scan_archives(workspace.spark, arguments.path)
    label_spec = (arguments.target, arguments.classes)
    scored_df = onboarding.onboard(
        workspace, arguments.name, archives, *label_spec, arguments.ignore
    )
    return scored_df.groupBy("model_name", "split").agg(
        count("*"), expr("avg(int(prediction = outcome)) AS accuracy")
    )


def retrain(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """If the trigger fires, publish a dataset, train and register the candidates, and promote the best."""
    use_case = _get_use_case(workspace, arguments)
    trigger = _TRIGGERS[arguments.trigger]
    return retraining.retrain(workspace, use_case, trigger, arguments.candidates).drop(
        "uri"
    )


def experiment(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Train candidates without recording a version or a model."""
    return training.run_experiment(
        workspace, _get_use_case(workspace, arguments), arguments.candidates
    ).drop("uri")


def retrain_detector(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """If feedback calls for it, retrain the detector on zipped pictures and the approved uploads."""
    archives = scan_archives(workspace.spark, arguments.path)
    return detector.retrain_detector(workspace, archives, decode=arguments.decoder)


def activate(workspace: Workspace, arguments: Arguments) -> None:
    """Serve a chosen model, for example to roll back."""
    promotion.activate(
        workspace, [(arguments.use_case, arguments.model_name, arguments.version)]
    )


def score(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Score Parquet files of raw records, keyed by line_id, with the active model."""
    records_df = workspace.spark.read.parquet(arguments.path)
    scored_df = scoring.score_batch(
        workspace, _get_use_case(workspace, arguments), records_df, key="line_id"
    )
    return scored_df.groupBy("status", "prediction").count()


def publish(workspace: Workspace, arguments: Arguments) -> None:
    """Send the raw records that arrive in a Parquet folder, keyed by line_id, as messages."""
    use_case = _get_use_case(workspace, arguments)
    active_model = scoring.active_models(workspace).get(arguments.use_case)
    if active_model is None:
        raise SystemExit(
            f"{use_case.name} has no active model whose recipe could prepare the records."
        )
    records_df = workspace.spark.readStream.schema(
        to_ddl({"line_id": "bigint", **use_case.record})
    ).parquet(arguments.path)
    broker = _create_broker(workspace, arguments)
    finish(
        producers.publish_records(
            workspace,
            use_case,
            records_df,
            active_model.model.recipe,
            broker,
            arguments.every,
        )
    )


def serve(workspace: Workspace, arguments: Arguments) -> None:
    """Store and score incoming records, and run the detector on incoming pictures."""
    broker = _create_broker(workspace, arguments)
    active_detector = detector.load_active_bright_region(workspace) or BrightRegion()
    finish(
        consumers.ingest_and_score(workspace, broker.stream(), arguments.every),
        consumers.detect_uploads(
            workspace,
            broker.stream(),
            lambda: active_detector,
            arguments.every,
            arguments.decoder,
        ),
    )


def queue(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Write the queues of records and pictures that await review."""
    pictures.write_picture_queue(workspace, consumers.uploads(workspace).read())
    return feedback.write_review_queue(workspace).groupBy("use_case").count()


def merge_verdicts(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Merge Parquet files of verdicts into the labels, and add approved pictures to the training set."""
    verdicts_df = workspace.spark.read.schema(VERDICTS).parquet(arguments.path)
    feedback.merge_verdicts(workspace, verdicts_df)
    feedback.merge_detection_verdicts(workspace, verdicts_df)
    pictures.ingest_confirmed_uploads(
        workspace, verdicts_df, consumers.uploads(workspace).read()
    )
    return status(workspace, arguments)


def status(workspace: Workspace, arguments: Arguments) -> DataFrame:
    """Show each use case's feedback, whether retraining is due, and its active model."""
    table_dfs = (
        table.read()
        for table in (workspace.features, workspace.predictions, workspace.versions)
    )
    trigger_df = feedback_trigger(
        *table_dfs, [*onboarding.known_use_cases(workspace).values(), DETECTION]
    )
    active_df = get_active_entries(workspace.registry.read()).select(
        "use_case", "model_name", "data_version"
    )
    return trigger_df.join(active_df, "use_case", "left").orderBy("use_case")


def compact(workspace: Workspace, arguments: Arguments) -> None:
    """Rewrite the features and predictions sorted by key, and print the folders that may then be deleted."""
    for table in (workspace.features, workspace.predictions):
        table.compact()
        for folder in table.expired_folders():
            print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its summary if it has one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardloom").setLevel(logging.INFO)
    summary_df = arguments.run(
        Workspace(build_session(arguments.master), arguments.workspace), arguments
    )
    if summary_df is not None:
        summary_df.show(truncate=False)


def _get_use_case(workspace: Workspace, arguments: Arguments) -> TabularUseCase:
    use_cases = onboarding.known_use_cases(workspace)
    if arguments.use_case not in use_cases:
        raise SystemExit(
            f"Unknown use case {arguments.use_case!r}. Choose from {', '.join(sorted(use_cases))}."
        )
    return use_cases[arguments.use_case]


def _create_broker(
    workspace: Workspace, arguments: Arguments
) -> FolderBroker | KafkaBroker:
    if arguments.kafka:
        return KafkaBroker(workspace.spark, arguments.kafka)
    return FolderBroker(workspace.spark, workspace.path("topics"))


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "use_case": {
            "help": "a built-in use case of records, or one that was onboarded"
        },
        "path": {"help": "a file or folder that Spark can read"},
        "name": {"help": "the name of the new use case"},
        "model_name": {},
        "version": {"type": int},
        "--separator": {"default": ","},
        "--names": {"help": "the names file of headerless input"},
        "--zipped": {
            "action": "store_true",
            "help": "read the first member of each zip archive",
        },
        "--target": {
            "required": True,
            "help": "the column that names a record's class",
        },
        "--classes": {
            "required": True,
            "nargs": "+",
            "help": "as that column spells them",
        },
        "--ignore": {
            "nargs": "+",
            "default": (),
            "help": "columns that are stored but are no features",
        },
        "--decoder": {
            "type": resolve_name,
            "default": decode_grey_png,
            "help": "MODULE:FUNCTION from bytes to pixels",
        },
        "--trigger": {"choices": _TRIGGERS, "default": "feedback"},
        "--candidates": {
            "nargs": "+",
            "choices": TRAINERS,
            "help": "by default those of the use case",
        },
        "--kafka": {
            "metavar": "SERVERS",
            "help": "by default, topics are folders in the workspace",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, for example every '5 seconds'",
        },
    }
    commands: dict[Callable, str] = {
        load: "use_case path --separator --names --zipped",
        onboard: "name path --target --classes --ignore",
        retrain: "use_case --trigger --candidates",
        experiment: "use_case --candidates",
        retrain_detector: "path --decoder",
        activate: "use_case model_name version",
        score: "use_case path",
        publish: "use_case path --kafka --every",
        serve: "--kafka --every --decoder",
        queue: "",
        merge_verdicts: "path",
        status: "",
        compact: "",
    }
    parser = argparse.ArgumentParser(
        prog="wardloom", description="Classify, review and retrain on Spark."
    )
    parser.add_argument(
        "--workspace",
        required=True,
        help="the folder that holds tables, datasets and models",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, option_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in option_names.split():
            subparser.add_argument(name, **options[name])
    return parser
