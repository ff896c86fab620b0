"""Run one job from the command line.

    python -m eventide JOB TABLES_DIR [--out FOLDER] [--master URL] [--show N] [--set NAME=VALUE ...]

JOB is the name of a public function in ``eventide.plans`` (``sensors``,
``text``, ``topics`` or ``streams``), for example ``sensor_min_job``. The
result is written as Parquet to ``--out`` (which must not exist yet) or its
first rows are shown. ``--set`` passes a text parameter of the job, for example
``--set commit_log=FOLDER`` so that the next ``topic_consume_job`` goes on where
this one stopped, or ``--set run_dir=FOLDER`` to resume a stream.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventide.plans import sensors, streams, text, topics
from eventide.session import build_session

MODULES = (sensors, text, topics, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m eventide", description="Run one eventide job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings")
    args = parser.parse_args(argv)
    settings = dict(setting.partition("=")[::2] for setting in args.settings)
    if unknown := settings.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    spark = build_session(master=args.master, app_name=f"eventide-{args.job}")
    try:
        result = available[args.job](spark, args.tables_dir, **settings)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
