"""Run one job: ``python -m outreach_engine <job> <tables_dir> [--show N] [--out PATH]``.

``--out`` writes the job's result as Parquet; otherwise the first rows are
printed.  ``spark.checkpoint.dir`` (or ``--checkpoint-dir`` when the cluster
names none) is where jobs write their table states and logs.
"""

from __future__ import annotations

import argparse
import sys

from .plans.catalog import all_jobs
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    ap = argparse.ArgumentParser(prog="outreach_engine", description=__doc__)
    ap.add_argument("job", choices=sorted(jobs))
    ap.add_argument("tables_dir")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--out")
    ap.add_argument("--checkpoint-dir")
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = build_session(args.master, app_name=f"outreach-{args.job}", checkpoint_dir=args.checkpoint_dir)
    df = jobs[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
