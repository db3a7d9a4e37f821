"""Command line: list the jobs, or run one over a folder of tables.

    python -m litspark list
    python -m litspark run pubs_by_country /data/literature --show 20
    python -m litspark run rank_by_relevance /data/literature --param term="mrna booster" --param k=50 \\
        --out /data/reports/ranked
"""

from __future__ import annotations

import argparse
import inspect
import sys

from litspark.plans import (approx, audits, core, duplicates, history, ingest, legacy, models, networks, people,
                            search, trends, xmlfiles)
from litspark.session import build_session

JOB_MODULES = (core, audits, people, trends, search, ingest, legacy, approx, networks, duplicates, history,
               models, xmlfiles)


def jobs() -> dict:
    """Every public function ``(spark, table_dir, ...)`` of the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "table_dir"]:
                found[name] = fn
    return found


def _typed(fn, pairs: list[str]) -> dict:
    params = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        if key not in params:
            raise SystemExit(f"unknown parameter {key!r}; known: {', '.join(list(params)[2:])}")
        default = params[key].default
        out[key] = type(default)(raw) if default not in (None, inspect.Parameter.empty) else raw
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="litspark", description="Bibliographic article analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("table_dir")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(f"{name:40s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        raise SystemExit(f"unknown job {args.job!r}; see 'python -m litspark list'")
    fn = registry[args.job]
    spark = build_session()
    result = fn(spark, args.table_dir, **_typed(fn, args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
