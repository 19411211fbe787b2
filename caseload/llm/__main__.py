"""Run one corpus query on a data folder and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from caseload.llm import queries
from caseload.session import build_session
from caseload.storage import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m caseload.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--save", required=True, help="a new folder for the result")
    parser.add_argument("--target", help="a new folder for the WARC or token files")
    args = parser.parse_args(argv)
    query = getattr(queries, args.query)
    options = {"target": args.target} if args.target else {}
    if options and query not in (queries.archive_pages, queries.store_token_ids):
        parser.error(f"{args.query} writes no files, so it takes no --target")
    spark = build_session()
    with scratch_space(spark):
        query(spark, args.data, **options).write.parquet(args.save)


if __name__ == "__main__":
    main()
