"""Run one query over a folder of topic dumps.

    python -m sluice list
    python -m sluice run tumbling_alert_counts /data/topics --out /data/results/tumbling
    python -m sluice run consumer_lag /data/topics --show 20

``--out`` writes the result as Parquet; otherwise ``--show`` rows are printed.
Spark settings come from the usual places (spark-submit, spark-defaults.conf).
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run a query")
    run.add_argument("query")
    run.add_argument("base", help="folder holding facility_messages.parquet and the other tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from sluice.plans.catalog import QUERIES
    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; see 'python -m sluice list'")
    from sluice.session import build_session
    spark = build_session(app_name=f"sluice-{args.query}")
    result = QUERIES[args.query](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
