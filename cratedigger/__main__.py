"""Command line.

    python -m cratedigger JOB --tables DIR [--master M] [--checkpoint-dir DIR] [--out DIR [--discard-work]]
    python -m cratedigger query --table NAME=PATH [--table NAME=PATH ...] --sql QUERY [--out DIR]
    python -m cratedigger bootstrap --dump PATH --tables DIR --service DIR [--checkpoint-dir DIR]
    python -m cratedigger ingest --collection-landing DIR --activity-landing DIR --work DIR [--max-files N]
    python -m cratedigger catalog --dump PATH --catalog DIR [--base-releases PATH]
    python -m cratedigger cycle --users DIR --base-users PATH --staging DIR --catalog DIR

``JOB`` runs one job over a folder of Parquet tables and shows (or writes) its result; jobs write
below the session's ``spark.checkpoint.dir`` (``--checkpoint-dir`` sets it when the session has
none). ``--discard-work`` deletes what the job wrote there once the result is in ``--out``. ``query`` answers a question in SQL over
tables of any format and over the newest snapshots of the service. ``bootstrap`` sets the service up in a new folder from a dump and the feed tables. ``ingest`` is the long-running consumer: it streams both landing folders into the staging
change log in one-second micro-batches until stopped. ``catalog`` merges a dump (an XML file, or a Parquet
table of elements) into the lasting catalog. ``cycle`` is the scheduled refresh: it folds
the complete staged batches into a new version of the user snapshot table and fills suggestions.
"""

from __future__ import annotations

import argparse

from cratedigger.jobs import JOBS
from cratedigger.session import build_session, discard_run_dirs


def run_job(args) -> None:
    spark = build_session(f"cratedigger-{args.job}", args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        if args.discard_work:
            discard_run_dirs(spark)
    else:
        result.show(50, truncate=80)


def run_query(args) -> None:
    from cratedigger.sources.tables import open_table, sql_over_views
    spark = build_session("cratedigger-query", args.master)
    tables = dict(table.split("=", 1) for table in args.table)
    result = sql_over_views(spark, {name: open_table(spark, path) for name, path in tables.items()}, args.sql)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=80)


def run_ingest(args) -> None:
    from cratedigger.sources.feeds import ACTIVITY, COLLECTION
    from cratedigger.streaming.ingest import feed_stream, start_ingest
    spark = build_session("cratedigger-ingest", args.master)
    streams = [feed_stream(spark, args.collection_landing, COLLECTION, args.max_files),
               feed_stream(spark, args.activity_landing, ACTIVITY, args.max_files)]
    query = start_ingest(streams, f"{args.work}/staging", f"{args.work}/rejects", f"{args.work}/checkpoints/ingest",
                         available_now=False, query_name="feed_ingest", copies_within=args.copies_within)
    query.awaitTermination()


def read_dump(spark, path: str):
    """A dump as one element per row, from an XML file or a Parquet table."""
    from cratedigger.sources.xml_dump import read_dump_file
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_dump_file(spark, path)


def run_bootstrap(args) -> None:
    from cratedigger.plans.service import bootstrap
    from cratedigger.sources.feeds import read_feeds
    spark = build_session("cratedigger-bootstrap", args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    view = bootstrap(spark, read_dump(spark, args.dump), read_feeds(spark, args.tables), args.service)
    print(f"{view.count()} users, catalog and staging in {args.service}")


def run_catalog(args) -> None:
    from cratedigger.plans.catalog import load_catalog
    spark = build_session("cratedigger-catalog", args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    dump = read_dump(spark, args.dump)
    base = spark.read.parquet(args.base_releases) if args.base_releases else None
    out = load_catalog(spark, dump, args.catalog, base)
    print(f"catalog at {out['releases_scored']}, rejected entries at {out['rejects']}")


def run_scheduled_cycle(args) -> None:
    from cratedigger.plans.cycle import run_cycle
    from cratedigger.sources.tables import read_latest
    spark = build_session("cratedigger-cycle", args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    out = run_cycle(spark, args.users, args.base_users, args.staging, read_latest(spark, f"{args.catalog}/releases_scored"))
    print(f"users snapshot version {out['version']} at {out['path']}, staged batches up to {out['consumed_batch']}")


def run_refresh(args) -> None:
    from cratedigger.plans.change_cycle import apply_staging, build
    from cratedigger.sources.tables import latest_version, read_latest
    spark = build_session("cratedigger-refresh", args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if latest_version(spark, f"{args.kept}/waiting") is None:
        build(spark.read.parquet(args.base_users), args.kept)
    version = apply_staging(spark, args.kept, args.staging, read_latest(spark, f"{args.catalog}/releases_scored"))
    print(f"version {version} of the tables in {args.kept}")


def main(argv: list[str] | None = None) -> None:
    import sys
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "ingest":
        p = argparse.ArgumentParser(prog="cratedigger ingest")
        p.add_argument("--collection-landing", required=True)
        p.add_argument("--activity-landing", required=True)
        p.add_argument("--work", required=True)
        p.add_argument("--max-files", type=int, default=1)
        p.add_argument("--copies-within", help="drop repeated messages within this time, such as '1 hour'; fixed for a work folder")
        p.add_argument("--master")
        return run_ingest(p.parse_args(argv[1:]))
    if argv and argv[0] == "query":
        p = argparse.ArgumentParser(prog="cratedigger query")
        p.add_argument("--table", action="append", required=True, metavar="NAME=PATH")
        p.add_argument("--sql", required=True)
        p.add_argument("--out")
        p.add_argument("--master")
        return run_query(p.parse_args(argv[1:]))
    if argv and argv[0] == "bootstrap":
        p = argparse.ArgumentParser(prog="cratedigger bootstrap")
        p.add_argument("--dump", required=True)
        p.add_argument("--tables", required=True)
        p.add_argument("--service", required=True)
        p.add_argument("--checkpoint-dir")
        p.add_argument("--master")
        return run_bootstrap(p.parse_args(argv[1:]))
    if argv and argv[0] == "catalog":
        p = argparse.ArgumentParser(prog="cratedigger catalog")
        p.add_argument("--dump", required=True)
        p.add_argument("--catalog", required=True)
        p.add_argument("--base-releases")
        p.add_argument("--checkpoint-dir")
        p.add_argument("--master")
        return run_catalog(p.parse_args(argv[1:]))
    if argv and argv[0] == "cycle":
        p = argparse.ArgumentParser(prog="cratedigger cycle")
        p.add_argument("--users", required=True)
        p.add_argument("--base-users", required=True)
        p.add_argument("--staging", required=True)
        p.add_argument("--catalog", required=True)
        p.add_argument("--checkpoint-dir")
        p.add_argument("--master")
        return run_scheduled_cycle(p.parse_args(argv[1:]))
    if argv and argv[0] == "refresh":
        p = argparse.ArgumentParser(prog="cratedigger refresh")
        p.add_argument("--kept", required=True)
        p.add_argument("--base-users", required=True)
        p.add_argument("--staging", required=True)
        p.add_argument("--catalog", required=True)
        p.add_argument("--checkpoint-dir")
        p.add_argument("--master")
        return run_refresh(p.parse_args(argv[1:]))
    p = argparse.ArgumentParser(prog="cratedigger")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--tables", required=True)
    p.add_argument("--master")
    p.add_argument("--checkpoint-dir")
    p.add_argument("--out")
    p.add_argument("--discard-work", action="store_true", help="keep only the result in --out, not the job's snapshots, staging and rejects")
    args = p.parse_args(argv)
    if args.discard_work and not args.out:
        p.error("--discard-work needs --out")
    return run_job(args)


if __name__ == "__main__":
    main()
