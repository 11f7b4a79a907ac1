"""Run one query over a folder of tables.

    python -m wayfarer search_queries.count_distinct_exact /path/to/tables
    python -m wayfarer message_queries.batch_location_enrich /path/to/tables --output /path/to/out

The query is a function of ``wayfarer.plans`` taking (spark, tables_dir). Without
``--output`` the first rows are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from wayfarer.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wayfarer", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module.function under wayfarer.plans, e.g. search_queries.sql_transform")
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    module, name = args.query.rsplit(".", 1)
    query = getattr(importlib.import_module(f"wayfarer.plans.{module}"), name)
    spark = build_session(args.master)
    result = query(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
