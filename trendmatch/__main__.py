"""Command line: run one job for one date, as a scheduler task would.

    python -m trendmatch daily --root /data/tables --run-date 2025-09-22 --out /data/runs
    python -m trendmatch import-feed --root /data/tables --csv catalog.csv --run-date 2025-09-22 --out /data/tables
    python -m trendmatch enrich --root /data/tables --out /data/runs
    python -m trendmatch snapshot --root /data/tables --run-date 2025-09-22 --out /data/runs
    python -m trendmatch collect --root /data/tables --run-date 2025-09-22 --geo FR --out /data/runs
    python -m trendmatch match --root /data/tables --run-date 2025-09-22 --geo FR --out /data/runs
    python -m trendmatch format-trends --root /data/tables --out /data/runs
    python -m trendmatch backfill --root /data/tables --out /data/runs
    python -m trendmatch match-files --root /data/tables --csv catalog.csv --trends /data/trends --run-date 2025-09-22 --out /data/runs
    python -m trendmatch publish --root /data/tables --run-date 2025-09-22 --out /data/runs

Each command prints the row count of its result (or the stage counts for ``daily``).
"""

from __future__ import annotations

import argparse
import sys

from trendmatch.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendmatch")
    parser.add_argument("command", choices=["daily", "import-feed", "enrich", "snapshot", "collect", "match", "format-trends", "backfill", "match-files", "publish"])
    parser.add_argument("--root", required=True, help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", required=True, help="folder for the job's stored results")
    parser.add_argument("--run-date", default=None, help="yyyy-MM-dd (yyyy-M-d accepted); default: latest run")
    parser.add_argument("--csv", default=None, help="raw catalog CSV for import-feed and match-files")
    parser.add_argument("--trends", default=None, help="folder with <run date>/data.json for match-files")
    parser.add_argument("--geo", default="FR")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from trendmatch.plans import daily, enrichment, matching, raw_files, services, trends
    from trendmatch.sources.tables import read_table

    if args.command == "daily":
        daily.daily_run(spark, args.root, args.run_date, args.geo, out=args.out).show(truncate=False)
        return 0
    if args.command == "import-feed":
        df = enrichment.import_catalog_csv(spark, args.csv, args.out, args.run_date)
    elif args.command == "enrich":
        df = enrichment.enrich_catalog(spark, args.root, out=args.out)
    elif args.command == "snapshot":
        df = enrichment.prepare_catalog_snapshot(spark, args.root, args.run_date, out=args.out)
    elif args.command == "collect":
        df = trends.collect_trends(spark, args.root, args.run_date, args.geo, out=args.out)
    elif args.command == "match":
        df = matching.match_products(spark, args.root, args.run_date, args.geo, out=args.out)
    elif args.command == "format-trends":
        df = trends.format_trends(spark, args.root, out=args.out)
    elif args.command == "backfill":
        df = matching.backfill_match_history(spark, args.root, out=args.out)
    elif args.command == "match-files":
        df = raw_files.match_from_raw_files(spark, args.csv, args.trends, read_table(spark, args.root, "keyword_replies"),
                                            args.run_date, args.out, args.geo)
    else:
        df = services.publish_matches(spark, args.root, args.run_date, args.geo, out=args.out)
    print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
