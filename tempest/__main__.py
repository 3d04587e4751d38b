"""Run one named job from the command line and write its result as Parquet.

    python -m tempest lateness.event_window_with_lateness /data/sensors /data/out/windows

The job is ``<module>.<function>`` in ``tempest.plans``; it reads its tables
from the input folder. The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from tempest.session import build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit("give the job as <module>.<function>, for example sequences.jump_alert")
    job = getattr(importlib.import_module(f"tempest.plans.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function!r} in tempest.plans.{module}")
    return job


PLAN_MODULES = ("analytics", "deliveries", "ingest", "lateness", "monitoring", "outputs", "readings", "sequences", "windows", "words")


def jobs() -> list[str]:
    """Every ``<module>.<function>`` in ``tempest.plans`` taking ``(spark, folder)``
    and returning a DataFrame."""
    names = []
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tempest.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_table = "DataFrame" in str(sig.return_annotation)
            if fn.__module__ == mod.__name__ and list(sig.parameters)[:2] == ["spark", "folder"] \
                    and returns_table:
                names.append(f"{module}.{name}")
    return sorted(names)


def main(argv=None) -> None:
    if argv is None:
        import sys
        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        print("\n".join(jobs()))
        return
    parser = argparse.ArgumentParser(prog="python -m tempest", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in tempest.plans")
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("output", help="Parquet output path (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"tempest {args.job}")
    job(spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
