"""Run a named query from the command line.

    python -m shopfloor order_reports.sales_by_region /data/retail --show 20
    python -m shopfloor listing_prep.clean_products /data/retail --out /data/out/clean --format parquet

The query is ``<module>.<function>`` from :mod:`shopfloor.plans`; the
folder holds the raw tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib

from shopfloor.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopfloor", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function> in shopfloor.plans, e.g. order_reports.monthly_sales")
    parser.add_argument("folder", help="folder holding the raw Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"shopfloor.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = query(spark, args.folder)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
