"""Run the card pricing jobs from the command line."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright import cards, plans, schemas, streaming
from pricewright.plans import catalog, dumps, forest, price_job, quotes, studies
from pricewright.session import session_builder
from pricewright.sources.reports import write_reports
from pricewright.sources.tables import read_table, stream_table
from pricewright.streaming import updates

Tables = dict[str, DataFrame]

TABLE_WIDTH = 240
MIN_CELL_WIDTH = 20


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Find all public ``(spark, data_dir) -> DataFrame`` report functions in the job modules."""
    reports = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                signature = inspect.signature(function)
                if (
                    not name.startswith("_")
                    and function.__module__ == module_info.name
                    and list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    reports[name] = function
    return reports


def report(
    spark: SparkSession, name: str, data_dir: str, output: str = "", save: str = ""
) -> Tables:
    """Run a report. Tables and models it writes go to --output; its result goes to --save."""
    report_fn = discover_reports()[name]
    if output and "output" not in inspect.signature(report_fn).parameters:
        raise SystemExit(f"{name} stores nothing of its own; use --save for its result")
    tables = {
        name: report_fn(spark, data_dir, **({"output": output} if output else {}))
    }
    return write_reports(save, tables) if save else tables


def price_model(
    spark: SparkSession, dump: str, output: str, fit_on: str = "all"
) -> Tables:
    """Train, evaluate and save the random forest price model from JSON Lines files."""
    run = price_job.run_price_job(spark, dump, output, fit_on)
    run.model.save(f"{output}/model")
    return {"metrics": run.metrics, "report": run.report}


def study_to_model(spark: SparkSession, exports: str, output: str) -> Tables:
    """Choose vocabulary sizes, then train and save the price model from a folder of JSON arrays."""
    run = price_job.run_study_to_model(spark, exports, output)
    run.model.save(f"{output}/model")
    return {"metrics": run.metrics, "report": run.report}


def price_completeness(spark: SparkSession, exports: str, output: str) -> Tables:
    """Profile the completeness of each price type in a folder of JSON arrays."""
    return studies.study_price_completeness(spark, exports, output)


def vocabulary(spark: SparkSession, exports: str, output: str) -> Tables:
    """Profile creature type words and keywords in a folder of JSON arrays."""
    return studies.study_vocabulary(spark, exports, output)


def convert_exports(spark: SparkSession, exports: str, output: str) -> Tables:
    """Convert a folder of JSON arrays to a typed table and list the unreadable files."""
    return dumps.convert_exports(spark, exports, output)


def load_dump(spark: SparkSession, dump: str, output: str) -> Tables:
    """Load JSON Lines files into a card table, quarantining invalid lines."""
    return {
        "outcomes": dumps.load_dump_files(spark, dump, output)
        .groupBy("outcome")
        .count()
    }


def merge_catalog(spark: SparkSession, data_dir: str, table: str) -> Tables:
    """Merge card updates into a stored catalog, seeded from the cards table on the first run."""
    updates_df = read_table(spark, data_dir, "card_updates")
    return {
        "catalog": catalog.merge_catalog(
            table, updates_df, cards.read_cards(spark, data_dir)
        )
    }


def refresh_labels(spark: SparkSession, data_dir: str, table: str) -> Tables:
    """Update a stored table of price labels from the quotes."""
    quotes_df = read_table(spark, data_dir, "price_quotes")
    return {
        "labels": quotes.refresh_labels(
            table, cards.read_cards(spark, data_dir), quotes_df
        )
    }


def score(spark: SparkSession, data_dir: str, model: str, output: str) -> Tables:
    """Predict the price of every creature in the catalog with a saved model."""
    scored_df = forest.predict_creature_prices(cards.read_cards(spark, data_dir), model)
    return write_reports(
        output, {"predictions": scored_df.select("id", "name", "price", "prediction")}
    )


def score_updates(
    spark: SparkSession, data_dir: str, model: str, output: str
) -> Tables:
    """Use a saved model to predict prices for card updates received since the last run."""
    updates_stream = stream_table(spark, data_dir, "card_updates", schemas.CARD_UPDATES)
    return {"scores": updates.score_updates(updates_stream, model, output)}


COMMANDS = (
    price_model,
    study_to_model,
    price_completeness,
    vocabulary,
    convert_exports,
    load_dump,
    merge_catalog,
    refresh_labels,
    score,
    score_updates,
    report,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a subparser from each command's signature; parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="pricewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the reports.").set_defaults(command=None)
    choices = {"name": list(discover_reports()), "fit_on": ["all", "train"]}
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, choices=choices.get(name), metavar=name)
            else:
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, choices=choices.get(name)
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of each result table."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, report_fn in sorted(discover_reports().items()):
            print(f"{name:27}{inspect.getdoc(report_fn).splitlines()[0]}")
        return
    spark = session_builder().getOrCreate()
    for name, table in command(spark, **args).items():
        print(name)
        table.show(truncate=max(MIN_CELL_WIDTH, TABLE_WIDTH // len(table.columns)))
