"""``python -m tallyforge.llm QUERY DATA OUT``: run a corpus query and write Parquet output."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from functools import partial

from tallyforge.llm import queries
from tallyforge.llm.url_filter import ALLOW, BLOCK, Rule
from tallyforge.session import build_session

_QUERIES = (
    queries.page_verdicts,
    queries.language_predictions,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.periodic_runs,
    queries.cross_entropy_scores,
    queries.near_copy_groups,
    queries.embedding_duplicates,
    queries.hard_negatives,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.token_counts,
    queries.mixed_corpus,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    options = vars(_build_parser().parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "output")
    )
    query(build_session(), data_dir, **options).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tallyforge.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    query_parsers = {
        query: subparsers.add_parser(query.__name__, help=query.__doc__)
        for query in _QUERIES
    }
    for query, subparser in query_parsers.items():
        subparser.add_argument("data", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    _add_url_options(query_parsers[queries.page_verdicts])
    _add_mix_options(query_parsers[queries.mixed_corpus])
    return parser


def _add_url_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--blocklist",
        required=True,
        help="text file or folder: a URL per line, scheme optional",
    )
    for verdict in (ALLOW, BLOCK):
        subparser.add_argument(
            f"--{verdict}",
            action="append",
            dest="rules",
            default=[],
            type=partial(_rule, verdict),
            metavar="HOST[/PATH]",
            help=f"{verdict} a host and its subdomains; of several rules the longest decides",
        )


def _add_mix_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--weights", type=json.loads, help="JSON object of weights by source"
    )
    subparser.add_argument(
        "--epochs", type=float, default=1.0, help="size of the mix, in corpora"
    )
    subparser.add_argument(
        "--seed", type=int, default=0, help="chooses the copies and their order"
    )


def _rule(verdict: str, site: str) -> Rule:
    host, slash, path = site.partition("/")
    if not host or host.endswith(":"):
        raise argparse.ArgumentTypeError(
            f"{site!r} must begin with a host, without a scheme"
        )
    return Rule(verdict, host.lower(), slash + path)


if __name__ == "__main__":
    main()
