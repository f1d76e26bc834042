"""Run one job from the command line.

    python -m skyledger JOB TABLES_DIR [--out DIR] [--as-of YYYY-MM-DD]
                        [--save PATH] [--show N] [--master URL]

The job's result is shown (``--show``, default 20 rows) or written as
Parquet to ``--save``.  ``python -m skyledger --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skyledger.plans import cycle, dashboard, exports, forecasting, history, ingest, maintenance, quality

MODULES = [dashboard, ingest, history, maintenance, exports, forecasting, quality]
EXTRA = {"daily_refresh": cycle.daily_refresh}


def jobs() -> dict:
    found = dict(EXTRA)
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "tables_dir")
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyledger", description=__doc__.split("\n")[1])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", dest="out_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--save")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    from skyledger.session import get_session

    spark = get_session(args.master)
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("out_dir", args.out_dir), ("as_of", args.as_of)) if v is not None and k in accepted}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
