"""The command line: list the jobs or run one, combine CSV files, and load, publish or query a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from touchline.catalog import JOBS
from touchline.config import DATE_FORMATS
from touchline.plans.load.consolidation import consolidate
from touchline.plans.load.publishing import replace_schema
from touchline.plans.load.totals import control_totals
from touchline.plans.load.warehouse import QUARANTINE_TABLES, LoadOptions, load
from touchline.plans.reports.views import register_views
from touchline.runtime import get_session
from touchline.schemas import RAW_RATINGS, RAW_RESULTS
from touchline.sources.jdbc import Database, read_warehouse, write_warehouse
from touchline.sources.store import Store
from touchline.sources.tables import open_warehouse


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        try:
            options = parse_job_options(jobs[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
        _output_result(jobs[args.job](get_session(), args.data_dir, **options), args)
    elif args.command == "load":
        _run_load(args)
    elif args.command == "consolidate":
        combined_df = consolidate(
            get_session(),
            args.folder,
            args.target,
            RAW_RATINGS if args.ratings else RAW_RESULTS,
        )
        print(f"Combined {combined_df.count()} records")
    elif args.command == "publish":
        warehouse = open_warehouse(get_session(), args.warehouse)
        control_totals(
            replace_schema(
                warehouse, Database(args.database), args.schema, args.left_out
            )
        ).show()
    else:
        spark = get_session()
        if args.warehouse.startswith("jdbc:"):
            register_views(
                read_warehouse(spark, Database(args.warehouse, schema=args.schema))
            )
        else:
            register_views(open_warehouse(spark, args.warehouse))
        _output_result(spark.sql(args.query), args)


def parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` and ``name.field=value`` into job arguments, cast to the types of their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    valid_keys = [
        key
        for name, default in defaults.items()
        for key in (
            [f"{name}.{field.name}" for field in fields(default)]
            if is_dataclass(default)
            else [name]
        )
    ]
    options = dict(defaults)
    for assignment in assignments:
        key, _, text = assignment.partition("=")
        if key not in valid_keys:
            raise ValueError(
                f"{job.__name__} has no option {key!r}; it takes: {', '.join(valid_keys) or 'none'}"
            )
        name, _, field = key.partition(".")
        if field:
            options[name] = replace(
                options[name],
                **{field: _cast_to_default_type(getattr(defaults[name], field), text)},
            )
        else:
            options[name] = _cast_to_default_type(defaults[name], text)
    return options


def _cast_to_default_type(default: Any, text: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _cast_to_default_type(default[0], part) for part in text.split(";") if part
        )
    if isinstance(default, Mapping):
        return dict(part.split(">", 1) for part in text.split(";") if part)
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if default is None else type(default)(text)


def _run_load(args: argparse.Namespace) -> None:
    spark = get_session()
    options = LoadOptions(
        date_forms=args.date_form or DATE_FORMATS,
        multiline=not args.single_line,
        max_rejected_share=args.max_rejected,
    )
    warehouse = load(spark, args.results, args.ratings, args.target, options)
    if args.database:
        write_warehouse(warehouse, Database(args.database, schema=args.schema))
    control_totals(warehouse).show()
    store = Store(spark, args.target)
    print(
        "Set aside:",
        ", ".join(f"{store.read(name).count()} {name}" for name in QUARANTINE_TABLES),
    )


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).options(header=True, escape='"').save(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser(jobs: Collection[str]) -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    output_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir", help="folder with the job's input tables")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option, such as top=3, rule.loss_gap=200, 'teams=Brazil;England' or 'fixes=Zaire>DR Congo'",
    )

    load_parser = subparsers.add_parser(
        "load", help="replace a warehouse from a results and a ratings input"
    )
    load_parser.add_argument(
        "results", help="CSV file or folder, or a .parquet table of raw text"
    )
    load_parser.add_argument(
        "ratings", help="CSV file or folder, or a .parquet table of raw text"
    )
    load_parser.add_argument("target", help="folder of the warehouse")
    load_parser.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="also copy the warehouse to this database",
    )
    load_parser.add_argument(
        "--schema", help="the schema of that database to use instead of its default"
    )
    load_parser.add_argument(
        "--date-form",
        action="append",
        metavar="FORM",
        help=f"an accepted spelling of dates, in order of preference: {', '.join(DATE_FORMATS)} or a Spark pattern",
    )
    load_parser.add_argument(
        "--max-rejected",
        type=float,
        default=1.0,
        metavar="SHARE",
        help="replace nothing if more than this share of an input is unusable; 0 accepts no fault",
    )
    load_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so large files can be split",
    )

    consolidate_parser = subparsers.add_parser(
        "consolidate",
        help="combine CSV files with differing headers into one raw table",
    )
    consolidate_parser.add_argument("folder", help="folder of CSV files")
    consolidate_parser.add_argument("target", help="data folder that gets the table")
    consolidate_parser.add_argument(
        "--ratings",
        action="store_true",
        help="the files hold ratings rather than results",
    )

    publish_parser = subparsers.add_parser(
        "publish", help="replace one schema of a database by a stored warehouse"
    )
    publish_parser.add_argument("warehouse", help="folder of the warehouse")
    publish_parser.add_argument("database", help="JDBC URL")
    publish_parser.add_argument(
        "schema", help="the schema whose four tables are replaced"
    )
    publish_parser.add_argument(
        "left_out", help="folder for the rows that the database's rules would refuse"
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query a warehouse with Spark SQL"
    )
    sql_parser.add_argument("warehouse", help="folder or JDBC URL")
    sql_parser.add_argument(
        "--schema", help="the schema of that database to use instead of its default"
    )
    sql_parser.add_argument(
        "query",
        help="may use countries, tournaments, matches, ratings and match_details",
    )
    return parser
