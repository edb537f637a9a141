"""Run one named report: ``python -m supplyscope REPORT ROOT [--out PATH] [--format parquet|csv|json] [--show N]``.

ROOT is the folder holding the six ``<table>.parquet`` inputs. Without
``--out`` the first rows are printed; with it the whole result is written
(replacing an earlier output).
"""

from __future__ import annotations

import argparse
import inspect

from supplyscope import queries


def reports() -> dict[str, object]:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__ and name != "forget_runs"
    }


def main(argv: list[str] | None = None) -> None:
    available = reports()
    parser = argparse.ArgumentParser(prog="python -m supplyscope", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(available))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"supplyscope-{args.report}").getOrCreate()
    df = available[args.report](spark, args.root)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
