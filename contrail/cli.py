"""Command line: ``python -m contrail.cli <command> ...`` (or via spark-submit).

Commands:
  bronze    --airlines CSV --airports CSV --flights CSV --root DIR
  medallion --airlines CSV --airports CSV --flights CSV --root DIR

A failed validation or step exits with status 1.
"""

from __future__ import annotations

import argparse
import logging
import sys

from contrail.plans.checks import ValidationError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail")
    parser.add_argument("command", choices=["bronze", "medallion"])
    for table in ("airlines", "airports", "flights"):
        parser.add_argument(f"--{table}", required=True, help=f"headed CSV file or folder for {table}")
    parser.add_argument("--root", required=True, help="lake folder that receives the tables")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    from contrail.session import build_session
    spark = build_session("contrail-" + args.command)
    inputs = {"airlines": args.airlines, "airports": args.airports, "flights": args.flights}
    try:
        if args.command == "bronze":
            from contrail.plans.ingest import refresh_bronze
            report, written = refresh_bronze(spark, inputs, args.root)
            report.show(100, truncate=False)
            if written is None:
                return 1
        else:
            from contrail.plans.medallion import refresh_all
            refresh_all(spark, inputs, args.root).show(truncate=False)
    except (ValidationError, FileNotFoundError) as err:
        logging.error("%s failed: %s", args.command, err)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
