"""Command line: run a job or start a streaming job.

    python -m rigwatch list
    python -m rigwatch run reconciliation_report --data /path/to/landed [--out /path/result] [--show 20]
        [--set quiet_start_hour=22 --set long_run_minutes=90]
    python -m rigwatch stream periodic_alerts --data /path/to/landed [--every "15 minutes"]

Jobs are looked up by name in the plan and streaming modules. ``run`` prints
rows or writes the result as Parquet; ``stream`` keeps a streaming job running
on its processing-time trigger (one cycle every 15 minutes by default). ``--set``
changes a rule parameter of ``rigwatch.config.Params`` for this call. Reports that
can be made for single days or hours take them as ``--day`` and ``--hour`` (UTC).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
from dataclasses import fields

from rigwatch.config import PARAMS_CONF, Params
from rigwatch.session import build_session

JOB_MODULES = [
    "rigwatch.plans.registry",
    "rigwatch.plans.loads",
    "rigwatch.plans.snapshots",
    "rigwatch.plans.polls",
    "rigwatch.plans.reconcile",
    "rigwatch.plans.alerts",
    "rigwatch.plans.routing",
    "rigwatch.plans.daily",
    "rigwatch.plans.hashrate",
    "rigwatch.plans.risk",
    "rigwatch.plans.machines",
    "rigwatch.plans.faults",
    "rigwatch.plans.mail",
    "rigwatch.streaming.alerts_stream",
    "rigwatch.streaming.offline_stream",
    "rigwatch.streaming.sample_stream",
]
STREAMS = {"periodic_alerts", "alert_outbox", "hourly_offline_stream", "stream_sample_dedupe"}


def is_job(fn) -> bool:
    """A job takes (spark, data_dir), has defaults for anything else, and returns a DataFrame."""
    if not inspect.isfunction(fn):
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "data_dir"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
        and str(sig.return_annotation) == "DataFrame"
    )


def find_job(name: str):
    for mod_name in JOB_MODULES:
        fn = getattr(importlib.import_module(mod_name), name, None)
        if is_job(fn):
            return fn
    raise SystemExit(f"no job named {name!r}; try: python -m rigwatch list")


def list_jobs() -> list[str]:
    names = []
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in vars(mod).items():
            if is_job(fn) and fn.__module__ == mod_name and not name.startswith("_"):
                names.append(name)
    return sorted(set(names))


def setting(text: str) -> tuple[str, str]:
    """A rule parameter and its value out of ``name=value``."""
    name, _, value = text.partition("=")
    if name not in {f.name for f in fields(Params)}:
        raise argparse.ArgumentTypeError(f"no rule parameter named {name!r}")
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rigwatch")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--day", action="append", type=dt.date.fromisoformat, dest="days")
    run.add_argument("--hour", action="append", type=dt.datetime.fromisoformat, dest="hours")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--data", required=True)
    stream.add_argument("--every", default="15 minutes")
    stream.add_argument("--master")
    for command in (run, stream):
        command.add_argument("--set", action="append", default=[], type=setting, metavar="NAME=VALUE", dest="params")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(list_jobs()))
        return
    spark = build_session(args.master)
    for name, value in args.params:
        spark.conf.set(PARAMS_CONF + name, value)
    job = find_job(args.job)
    if args.cmd == "run":
        period = {name: getattr(args, name) for name in ("days", "hours") if getattr(args, name)}
        df = job(spark, args.data, **period)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        job(spark, args.data, trigger={"processingTime": args.every})
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
