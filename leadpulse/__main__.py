"""Run one job from the command line.

    spark-submit --py-files leadpulse.zip -m leadpulse daily_report /data/outreach --as-of 2024-10-02
    python -m leadpulse campaign_weekly_series /data/outreach --output /lake/weekly_series

The job's result is shown, or written as Parquet to ``--output``, a folder
that must not exist yet. Jobs without a report date ignore ``--as-of``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from leadpulse import jobs
from leadpulse.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        if (fn.__module__ == jobs.__name__ and list(sig.parameters)[:2] == ["spark", "tables_dir"]
                and sig.return_annotation in ("DataFrame", "'DataFrame'") and not name.startswith("_")):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadpulse", description="Run one outreach job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--as-of", help="report date, YYYY-MM-DD (default: latest replica sync)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
