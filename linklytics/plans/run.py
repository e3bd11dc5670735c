"""Run one query by name and write its result.

    python -m linklytics.plans.run QUERY ROOT OUTPUT [--format parquet|json] [--owner NAME] [--link CODE] [--sort ORDER]

ROOT is the folder holding ``<table>.parquet``; OUTPUT must not exist yet.
``link_report`` takes --owner and --link, ``owner_report`` takes --owner and --sort.
"""

from __future__ import annotations

import argparse

from linklytics.operators.reports import SORTS
from linklytics.plans.catalog import find_query
from linklytics.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--owner")
    parser.add_argument("--link")
    parser.add_argument("--sort", choices=SORTS)
    args = parser.parse_args(argv)
    chosen = {k: v for k, v in (("owner", args.owner), ("link", args.link), ("sort", args.sort)) if v is not None}
    spark = build_session(app_name=f"linklytics-{args.query}")
    result = find_query(args.query)(spark, args.root, **chosen)
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
