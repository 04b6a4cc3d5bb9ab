"""Run any job over a data folder from the command line (``spark-submit`` or ``python -m``).

    python -m marketlens.cli quality_gate /data/marketing
    spark-submit marketlens/cli.py lift_summary /data/marketing --output /out/lift
    python -m marketlens.cli audit /exports/orders.csv --key order_id --rules rules.json --load-to /clean/orders
    python -m marketlens.cli sql /data/marketing /my/queries
    python -m marketlens.cli mail_update /data/marketing /data/june --as-of 2026-07-01

The process exit status carries the outcome: a load gate exits with its
audit status (0 PASS, 1 REVIEW, 3 FAIL, 2 unreadable input), a report run
exits 1 when any analysis failed, and every other job exits 0 on success.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import (
    audience,
    campaigns,
    channel,
    exports,
    facilities,
    likelihood,
    mailing,
    quality,
    reports,
    sketches,
    streams,
)
from marketlens.plans.reports import any_failed

JOB_MODULES = (channel, campaigns, exports, mailing, facilities, quality, reports, streams, sketches, audience, likelihood)
REPORT_RUNS = {"channel_report_run", "mail_report_run", "custom_query_run"}


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def load_rules(path: str | None) -> dict:
    """Range rules from a JSON object mapping a column to an optional ``min`` and ``max``."""
    if not path:
        return {}
    with open(path, encoding="utf-8") as fh:
        raw = json.load(fh)
    return {col: (bounds.get("min"), bounds.get("max")) for col, bounds in raw.items()}


def audit_main(argv: list[str]) -> int:
    """Audit one CSV or Parquet export; print the findings; load it unless FAIL; exit with the gate status."""
    parser = argparse.ArgumentParser(prog="marketlens audit")
    parser.add_argument("path", help="a CSV file or folder, or a Parquet file or folder")
    parser.add_argument("--key", help="key column whose repeated values are reported")
    parser.add_argument("--rules", help="JSON file: {column: {min: x, max: y}}, bounds inclusive")
    parser.add_argument("--format", choices=["csv", "parquet"], help="default: from the file name")
    parser.add_argument("--load-to", help="write the audited table here (Parquet) unless the verdict is FAIL")
    parser.add_argument("--report", help="write the findings here (Parquet)")
    args = parser.parse_args(argv)

    from marketlens.jobs.quality import gate_path
    spark = SparkSession.builder.appName("marketlens-audit").getOrCreate()
    fmt = args.format or ("parquet" if args.path.rstrip("/").endswith(".parquet") else "csv")
    gate, found = gate_path(spark, args.path, fmt, args.key, load_rules(args.rules), args.load_to)
    if found is not None:
        found.orderBy("position").show(found.count(), truncate=False)
        if args.report:
            found.write.mode("overwrite").parquet(args.report)
    gate.show(truncate=False)
    return int(gate.first()["exit_code"])


def sql_main(argv: list[str]) -> int:
    """Run a folder of SQL files over the stored tables; exit 1 when any of them failed."""
    parser = argparse.ArgumentParser(prog="marketlens sql")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("folder", help="folder of .sql files, one query each")
    args = parser.parse_args(argv)
    status = reports.sql_folder_run(SparkSession.builder.appName("marketlens-sql").getOrCreate(), args.data_dir, args.folder)
    status.orderBy("position").show(status.count(), truncate=False)
    return 1 if any_failed(status) else 0


def mail_update_main(argv: list[str]) -> int:
    """Add newly arrived rows to the stored email tables and print whose status changed."""
    parser = argparse.ArgumentParser(prog="marketlens mail_update")
    parser.add_argument("data_dir", help="data folder whose stored email tables are updated")
    parser.add_argument("new_dir", help="folder with the new rows as subscribers, sends and mail_events")
    parser.add_argument("--as-of", required=True, help="day of the statuses, as yyyy-mm-dd")
    args = parser.parse_args(argv)
    reports.update_warehouse(SparkSession.builder.appName("marketlens-mail-update").getOrCreate(), args.data_dir, args.new_dir, args.as_of).show()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "audit":
        return audit_main(argv[1:])
    if argv and argv[0] == "sql":
        return sql_main(argv[1:])
    if argv and argv[0] == "mail_update":
        return mail_update_main(argv[1:])
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="store the result as Parquet at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if "exit_code" in result.columns:
        return int(result.first()["exit_code"])
    if args.job in REPORT_RUNS:
        return 1 if any_failed(result) else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
