"""Run a corpus report on a data directory, and write or display the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from fieldwork.llm.queries import REPORTS
from fieldwork.session import build_session, create_local_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldwork.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "data_dir", help="the folder of documents, labels and benchmark"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the rows as Parquet; without it, some are shown",
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
    args = parser.parse_args(argv)
    report_df = args.report(
        create_local_session(args.cores) if args.cores else build_session(),
        args.data_dir,
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=60)


if __name__ == "__main__":
    main()
