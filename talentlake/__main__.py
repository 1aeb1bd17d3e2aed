"""Command line: ``python -m talentlake <job> <tables_dir>`` or ``python -m talentlake --list``."""

from __future__ import annotations

import argparse
import inspect

from talentlake import jobs
from talentlake.session import build_session


def job_names() -> list[str]:
    def runnable(fn) -> bool:
        params = list(inspect.signature(fn).parameters.values())
        return [p.name for p in params[:2]] == ["spark", "root"] and all(
            p.default is not inspect.Parameter.empty for p in params[2:])

    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and runnable(fn))


def main() -> None:
    parser = argparse.ArgumentParser(prog="talentlake", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--warehouse", help="lasting warehouse folder, for jobs that continue one")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    spark = build_session(args.master)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    getattr(jobs, args.job)(spark, args.tables_dir, **options).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
