"""Run one job from the command line.

    python -m starloom JOB --tables ROOT [--out PATH] [--master URL]
        [--warehouse PATH] [--feed NAME] [--version NAME]
    python -m starloom --list

JOB is a function of ``starloom.jobs`` or ``starloom.streaming.jobs``; ROOT
is the folder of landed tables.  With ``--out`` the result is written there
as Parquet, otherwise its first rows are shown.  A load keeps its tables and
ledger in the folder that ``--warehouse`` names, and goes on there next time.
"""

from __future__ import annotations

import argparse
import inspect

from starloom import jobs
from starloom.session import build_session
from starloom.streaming import jobs as stream_jobs


# Helpers of the jobs module that take (spark, root) but are not jobs.
NOT_JOBS = {"export_of", "open_warehouse"}


def available_jobs() -> dict[str, object]:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and name not in NOT_JOBS
                and params[:2] == ["spark", "root"]
            ):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description="Run a starloom job over landed export tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder of landed tables (<table>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet (a folder that does not exist yet)")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    parser.add_argument("--warehouse", help="folder of the star warehouse that a load adds to")
    parser.add_argument("--feed", help="feed that a load is recorded for")
    parser.add_argument("--version", help="export version that a load is recorded as")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return
    if args.job not in found or not args.tables:
        parser.error("give a known job and --tables")
    options = {k: v for k in ("warehouse", "feed", "version") if (v := getattr(args, k)) is not None}
    unknown = options.keys() - inspect.signature(found[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no --{sorted(unknown)[0]}")
    spark = build_session(args.master)
    result = found[args.job](spark, args.tables, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
