"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from picturemill.jobs import (
    annotate,
    build,
    catalog,
    download,
    harvest,
    previews,
    profiles,
    recommend,
    refresh,
    reports,
    sidecars,
    tagging,
)
from picturemill.plans.registry import QUERIES
from picturemill.session import build_session
from picturemill.sources.stored import store
from picturemill.sources.tables import read_table
from picturemill.sources.web import LiveWeb, RecordedWeb
from picturemill.streaming import collection, favorites, tags
from picturemill.streaming.runner import Pace


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a named query on a data folder, and store its result or show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if output:
        store(result, output)
    else:
        result.show(rows, truncate=60)


COMMANDS = (
    build.build_collection,
    catalog.catalog_from_graph,
    catalog.merge_catalog,
    harvest.harvest_catalog,
    download.import_responses,
    download.fetch_images,
    download.download_images,
    refresh.refresh_downloads,
    annotate.inventory_images,
    annotate.decode_images,
    annotate.annotate_exif,
    annotate.annotate_full_exif,
    annotate.annotate_colors,
    annotate.annotate_backlog,
    previews.gallery_previews,
    tagging.apply_tag_entries,
    tagging.sketch_tag_audience,
    sidecars.import_sidecars,
    sidecars.export_sidecars,
    sidecars.pack_collection,
    sidecars.unpack_collection,
    reports.select_favorites,
    reports.collection_report,
    reports.favorites_report,
    profiles.build_profiles,
    profiles.refresh_profiles,
    recommend.recommend_popular,
    recommend.recommend_by_co_favorites,
    recommend.recommend_by_content,
    recommend.recommend_hybrid,
    recommend.recommend_latent_factors,
    recommend.evaluate_recommendations,
    recommend.tune_recommender,
    collection.stream_downloads,
    collection.stream_new_images,
    collection.stream_collection_counts,
    tags.stream_tag_counts,
    tags.stream_trending_tags,
    tags.stream_tagging_sessions,
    favorites.stream_favorites,
    favorites.stream_favorite_tags,
    favorites.stream_tagged_picks,
    query,
)

_WEB_SETTINGS_HELP = {
    "user_agent": "what requests say about their sender",
    "timeout": "seconds that a host may stay silent",
    "deadline": "seconds that one body may take in all",
    "max_bytes": "size of the largest body to accept",
    "retries": "further attempts after a passing failure",
    "max_wait": "seconds of the longest pause to grant a host",
    "tasks": "tasks that fetch",
    "connections": "hosts that one task talks to at a time",
    "per_host": "most requests in flight to one host",
    "requests_per_second": "most requests a second to one host",
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if name == "web":
        parser.add_argument(
            "--recorded-web",
            help="table of recorded answers to use instead of the network",
        )
        for setting, help_text in _WEB_SETTINGS_HELP.items():
            web_default = getattr(LiveWeb, setting)
            parser.add_argument(
                f"--{setting.replace('_', '-')}",
                type=type(web_default),
                default=web_default,
                help=help_text,
            )
    elif name == "pace":
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval",
            help="keep running and look for new files this often, e.g. '1 minute'",
        )
    elif name == "name":
        parser.add_argument(
            name, choices=sorted(QUERIES), metavar=name, help="one of: %(choices)s"
        )
    elif default is parameter.empty:
        parser.add_argument(name)
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            option,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "picturemill", description="Collect, annotate, analyse and recommend images."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    if name == "pace":
        return Pace(args.files_per_batch, args.interval)
    if name == "web" and args.recorded_web:
        return RecordedWeb(read_table(spark, args.recorded_web, "http_responses"))
    if name == "web":
        return LiveWeb(
            **{setting: getattr(args, setting) for setting in _WEB_SETTINGS_HELP}
        )
    return getattr(args, name)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"picturemill {args.job.__name__}")
    args.job(
        spark,
        **{
            parameter.name: _resolve_argument(spark, args, parameter.name)
            for parameter in _get_job_parameters(args.job)
        },
    )
