"""Run one job from the command line and save its result as Parquet.

    spark-submit --py-files tally.zip -m tally.cli hourly_team_score /data/game /out/hourly

The job name is a function of ``tally.plans`` (archive, live, text, records,
programs, reviews) or ``tally.streaming.jobs``; ``--param key=value`` passes
keyword parameters as strings (numbers are converted).
"""

from __future__ import annotations

import argparse
import importlib

from tally.session import build_session

MODULES = ["tally.plans.archive", "tally.plans.live", "tally.plans.text", "tally.plans.records",
           "tally.plans.programs", "tally.plans.reviews", "tally.streaming.jobs"]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def _value(v: str):
    for cast in (int, float):
        try:
            return cast(v)
        except ValueError:
            pass
    return v


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("base_dir")
    ap.add_argument("output")
    ap.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, f"tally-{args.job}")
    df = find_job(args.job)(spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    df.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
