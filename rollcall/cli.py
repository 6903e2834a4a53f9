"""Run the consumer or the producer from a configuration file, or a plan over a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import yaml
from pyspark.sql import SparkSession

from rollcall import service
from rollcall.config import Config, ConfigError, bind_arguments
from rollcall.plans.catalog import discover_plans, get_plan_options
from rollcall.session import start_session
from rollcall.streaming.tuning import ROCKSDB_STATE_SETTINGS
from rollcall.workspace import removing_intermediates

logger = logging.getLogger(__name__)

_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Failures are logged and re-raised so the process exits with a non-zero status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except ConfigError as error:
        parser.error(str(error))
    except Exception as error:
        logger.error("The job failed with %s", type(error).__name__)
        raise


def _consume(arguments: argparse.Namespace) -> None:
    """Stream the log into the configured sinks."""
    spark, config = _load_session_and_config(arguments.config)
    service.run_consumer(spark, config, arguments.sink, arguments.once)


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the users of landed responses to the log."""
    spark, config = _load_session_and_config(arguments.config)
    if arguments.all:
        service.publish_all(spark, config)
    else:
        service.run_producer(spark, config, arguments.once)


def _rebuild(arguments: argparse.Namespace) -> None:
    """Replace a summary sink's table with the summary of the whole log."""
    spark, config = _load_session_and_config(arguments.config)
    service.rebuild_sink(spark, config, arguments.sink)


def _show(arguments: argparse.Namespace) -> None:
    """Print the first rows of a sink's store."""
    spark, config = _load_session_and_config(arguments.config)
    config.open_target(spark, arguments.sink).read().show(arguments.rows)


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a plan over the tables of a data folder."""
    _configure_logging({})
    plan = discover_plans()[arguments.plan]
    defaults = get_plan_options(plan)
    options = {
        name: _parse_option_value(text, defaults.get(name))
        for name, text in arguments.set
    }
    bound_plan = bind_arguments(plan, options, arguments.plan, leading=2)
    spark = start_session(dict(arguments.conf))
    with removing_intermediates(spark):
        result_df = bound_plan(spark, arguments.data_dir)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(arguments.rows)


def _list_plans(arguments: argparse.Namespace) -> None:
    """List the plans."""
    for name, plan in discover_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _describe_plan(arguments: argparse.Namespace) -> None:
    """Show what a plan returns, and its options."""
    plan = discover_plans()[arguments.plan]
    print(inspect.getdoc(plan))
    for name, default in get_plan_options(plan).items():
        print(f"  --set {name}=...  (default: {default!r})")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    consume = add_command("consume", _consume)
    publish = add_command("publish", _publish)
    rebuild = add_command("rebuild", _rebuild)
    show = add_command("show", _show)
    for subparser in (consume, publish, rebuild, show):
        subparser.add_argument("config", help="a YAML configuration file")
    publish_mode_group = publish.add_mutually_exclusive_group()
    for subparser in (consume, publish_mode_group):
        subparser.add_argument(
            "--once", action="store_true", help="stop after catching up"
        )
    publish_mode_group.add_argument(
        "--all", action="store_true", help="publish all responses, without a checkpoint"
    )
    consume.add_argument(
        "--sink",
        action="append",
        default=[],
        help="run only this sink; may be repeated",
    )
    rebuild.add_argument(
        "--sink", required=True, help="the summary sink whose table is replaced"
    )
    show.add_argument("--sink", required=True, help="the sink whose target is read")

    add_command("list", _list_plans)
    describe = add_command("describe", _describe_plan)
    run = add_command("run", _run_plan)
    for subparser in (describe, run):
        subparser.add_argument(
            "plan",
            choices=discover_plans(),
            metavar="plan",
            help="a name from 'rollcall list'",
        )
    run.add_argument("data_dir", help="the folder with the Parquet tables")
    run.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    for subparser in (show, run):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    for flag, help_text in (
        ("--set", "an option of the plan"),
        ("--conf", "a Spark setting"),
    ):
        run.add_argument(
            flag,
            action="append",
            default=[],
            type=_parse_assignment,
            metavar="NAME=VALUE",
            help=help_text,
        )
    return parser


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_option_value(text: str, default: object) -> object:
    """Parse numeric and list options as YAML; return string and path options unchanged."""
    return text if default is None or isinstance(default, str) else yaml.safe_load(text)


def _load_session_and_config(path: str) -> tuple[SparkSession, Config]:
    config = Config.load(path)
    _configure_logging(config.logging)
    return start_session({**ROCKSDB_STATE_SETTINGS, **config.spark}), config


def _configure_logging(settings: Mapping) -> None:
    if log_file := settings.get("file"):
        Path(log_file).parent.mkdir(parents=True, exist_ok=True)
    logging.basicConfig(filename=log_file, format=settings.get("format", _LOG_FORMAT))
    logging.getLogger("rollcall").setLevel(settings.get("level", "INFO"))
