"""Argument definitions shared by multiple subcommands."""

import argparse
from argparse import ArgumentParser
from collections.abc import Callable

from citeloom.functions.filenames import DEFAULT_CATEGORY
from citeloom.operators.inspire import THEORY_SUBJECTS
from citeloom.streaming.batches import StreamConfig

ArgumentAdder = Callable[[ArgumentParser], object]


def argument(name: str, help_text: str, **options: object) -> ArgumentAdder:
    return lambda parser: parser.add_argument(name, help=help_text, **options)


def flag(name: str, help_text: str) -> ArgumentAdder:
    return argument(name, help_text, action="store_true")


def mutually_exclusive(
    *arguments: ArgumentAdder, required: bool = True
) -> ArgumentAdder:
    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        for add_argument in arguments:
            add_argument(group)

    return add_group


def _parse_subject(text: str) -> tuple[str, str]:
    scheme, separator, term = text.partition(":")
    if not separator:
        raise argparse.ArgumentTypeError("a subject looks like SCHEME:TERM")
    return scheme, term


CORPUS = argument("corpus", "the corpus folder")
FEED = argument(
    "--feed", "the feed to work on", choices=("arxiv", "inspire"), required=True
)
SUBJECTS = argument(
    "--subjects",
    "the MARC subjects to admit",
    type=_parse_subject,
    nargs="+",
    default=THEORY_SUBJECTS,
    metavar="SCHEME:TERM",
)
CATEGORY = argument(
    "--category", "the e-print category to keep (%(default)s)", default=DEFAULT_CATEGORY
)
IDS = mutually_exclusive(
    argument("--id", "one paper id"),
    argument("--id-file", "a text file with an id per line"),
)
MAX_PARALLEL = argument(
    "--max-parallel",
    "requests to a live server at a time (%(default)s)",
    type=int,
    default=1,
)
OUTPUT_FOLDER = argument("folder", "a new folder to write to")
TARGET_LISTING = argument("listing", "a text listing of the own store")
SOURCE_LISTING = argument("listing", "a text listing of the source store")
RECORD_SOURCE = (
    mutually_exclusive(
        argument("--url", "a live record URL with {id} in it"),
        argument("--log", "a Parquet log of fetches to replay"),
    ),
    MAX_PARALLEL,
    SUBJECTS,
)
BULK = argument(
    "--bulk",
    "replay so many logged pages at a time, not one by one",
    type=int,
    metavar="PAGES",
)
FEED_SOURCES = (
    mutually_exclusive(
        argument("--arxiv-url", "the e-print feed's endpoint"),
        argument("--arxiv-log", "a log to replay instead"),
    ),
    mutually_exclusive(
        argument("--inspire-url", "the catalogue's endpoint"),
        argument("--inspire-log", "a log to replay instead"),
    ),
    argument("--arxiv-set", "the e-print feed's set, if not the usual one"),
    argument("--inspire-set", "the catalogue feed's set, if not the usual one"),
    SUBJECTS,
    MAX_PARALLEL,
    BULK,
)
CHUNK_SOURCE = mutually_exclusive(
    argument("--mirror", "a folder that holds the chunks, in place of their URLs"),
    argument("--chunk-table", "a Parquet table that holds the chunks"),
    required=False,
)
PUBLISH_ARGS = (
    argument("destination", "the folder for the PDFs and their ledger"),
    CHUNK_SOURCE,
    CATEGORY,
)
URL_PREFIX = argument(
    "--url-prefix", "what the listed URLs start with, such as s3://bucket/pdf"
)
ALL_MONTHS = flag("--all", "the last month too")
TARGET_STORE = argument("store", "the folder with the published PDFs and the bundles")
SAVE_LOCALLY = flag("--save-locally", "keep the month folders, ready for bundling")
BUNDLE_ARGS = (
    argument("working_folder", "the folder with the month folders"),
    argument("destination", "the folder for the archives"),
    argument("--store-listing", "a text listing that shows earlier bundles"),
)
WATCH_ARGS = (
    argument("watched", "the growing folder"),
    argument("checkpoint", "the folder in which the stream saves its progress"),
    flag("--once", "catch up and end"),
    argument(
        "--interval",
        "seconds between looks (%(default)s)",
        type=int,
        default=StreamConfig.interval_seconds,
    ),
    argument("--files-per-batch", "the most files in one batch", type=int),
)
