"""Command-line runner: ``python -m convene list`` and ``python -m convene run JOB ROOT``.

``run`` builds a session with the job settings, runs the named job over the
tables under ROOT and either shows the first rows or writes the result
(Parquet or JSON records) to ``--out``, replacing earlier output there.
Jobs named ``write_*`` decide and write their changed tables under ``--out``
and show the decision rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from convene.plans import (
    bundle, catalog, integrity, judging, lodging, publish, reports, scheduling, streams, workflows,
)

QUERY_MODULES = (reports, catalog, scheduling, judging, integrity, workflows, lodging, streams, bundle)


def _required(fn) -> list[str]:
    return [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]


def jobs() -> dict[str, tuple[object, bool]]:
    """Every job by name: (function, whether it writes tables under --out).

    Query jobs take (spark, root); table-writing jobs take (spark, root, out).
    """
    out = {}
    for module in (*QUERY_MODULES, publish):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if "DataFrame" not in str(inspect.signature(fn).return_annotation):
                continue
            req = _required(fn)
            if req == ["spark", "root"]:
                out[name] = (fn, False)
            elif req == ["spark", "root", "out"]:
                out[f"{name}" if module is not publish else f"write_{name}"] = (fn, True)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m convene")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the tables")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see `python -m convene list`", file=sys.stderr)
        return 2

    from convene.session import build_session
    from convene.sources import export_json, write_table

    spark = build_session(args.master)
    fn, writes = table[args.job]
    if writes:
        if not args.out:
            print(f"{args.job} writes tables; give --out", file=sys.stderr)
            return 2
        fn(spark, args.root, args.out).show(args.show, truncate=False)
        return 0
    result = fn(spark, args.root)
    if args.out:
        if args.format == "json":
            export_json(result, args.out)
        else:
            write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
