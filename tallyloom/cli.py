"""Command-line interface. See ``python -m tallyloom --help``."""

import argparse
import logging
from collections.abc import Sequence

from tallyloom.jobs import JobCatalog
from tallyloom.plans import find_plans
from tallyloom.project import Config, Project
from tallyloom.session import build_session
from tallyloom.sources.formats import write_table


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the delivered tables")
    common.add_argument(
        "--work",
        help="folder for stored results (default: a new one in spark.checkpoint.dir)",
    )
    common.add_argument(
        "--config", help="folder of YAML files to lay over the packaged settings"
    )

    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Profiling, modelling and marketing-mix jobs."
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where an error was raised"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="list the ready-made analyses")
    subparsers.add_parser("datasets", parents=[common], help="list the data catalog")
    subparsers.add_parser("jobs", parents=[common], help="list the job catalog")
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run jobs of the job catalog"
    )
    run_parser.add_argument(
        "jobs", nargs="*", help="the jobs to run (default: all, in catalog order)"
    )
    plan_parser = subparsers.add_parser(
        "plan", parents=[common], help="run one ready-made analysis"
    )
    plan_parser.add_argument("name", choices=sorted(find_plans()), metavar="name")
    plan_parser.add_argument(
        "--output",
        help="a .parquet or .csv path for the result (default: show its first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On an invalid setting or missing input, exit with an error message instead of a traceback."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        _run_command(args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        if args.traceback:
            raise
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_command(args: argparse.Namespace) -> None:
    if args.command == "plans":
        for name, plan_fn in find_plans().items():
            print(f"{name}: {plan_fn.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    project = Project(build_session(), Config(args.data, args.work, args.config))
    job_catalog = JobCatalog(project)
    if args.command == "datasets":
        for key in project.catalog.keys():
            print(f"{key}: {project.catalog.dataset(key).uri}")
    elif args.command == "jobs":
        for job in job_catalog.names:
            print(f"{job}: {', '.join(task.name for task in job_catalog.tasks(job))}")
    elif args.command == "run":
        job_catalog.run(args.jobs or None)
        print(f"Results are in {project.config.work_dir}")
    else:
        result_df = find_plans()[args.name](project.spark, project.config)
        if args.output:
            write_table(result_df, args.output)
        else:
            result_df.show()
