"""Run one corpus query on a dataset folder."""

import argparse
from collections.abc import Sequence

from listenhouse import scratch
from listenhouse.llm.queries import QUERIES
from listenhouse.session import cluster_session, local_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("listenhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--input", required=True, help="the dataset folder")
    parser.add_argument(
        "--output", help="new folder for the result; without it rows are shown"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with this many cores"
    )
    args = parser.parse_args(argv)
    spark = local_session(args.cores) if args.cores else cluster_session()
    with scratch.cleared_afterwards(spark):
        result = queries_by_name[args.query](spark, args.input)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
