"""Command line: run a job with ``spark-submit -m loanlake`` or ``python -m loanlake``.

    python -m loanlake applications <intake_csv_path> <output_root>
    python -m loanlake calls <exports_csv_path> <output_root>
    python -m loanlake events <bootstrap_servers> <topic> <output_root> [protocol] [mechanism]
    python -m loanlake events-table <messages_parquet> <output_root> [topic]
    python -m loanlake publish <jsonl_path> <topic_parquet_dir>
    python -m loanlake publish-kafka <jsonl_path> <bootstrap_servers> <topic> [protocol] [mechanism]
    python -m loanlake dashboard <applications_root> <events_root> <filters_parquet> <output_root>
    python -m loanlake report <name> <tables_root>

Broker credentials are read from LOANLAKE_KAFKA_USERNAME / LOANLAKE_KAFKA_PASSWORD and
are never printed.
"""

from __future__ import annotations

import sys

from loanlake.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    command, args = argv[0], argv[1:]
    spark = build_session(f"loanlake-{command}")
    from loanlake.plans import jobs, merges, releases, reports
    from loanlake.sources import (
        read_call_exports_csv, read_intake_csv, read_jsonl_files, read_published, read_topic_bounded,
        read_topic_table,
    )
    from loanlake.sources.topic import kafka_write_options, scram_jaas_from_env
    if command == "applications":
        jobs.run_applications_job(spark, read_intake_csv(spark, args[0]), args[1])
    elif command == "calls":
        jobs.run_calls_job(spark, read_call_exports_csv(spark, args[0]), args[1])
    elif command == "events":
        servers, topic, out = args[0], args[1], args[2]
        protocol = args[3] if len(args) > 3 else None
        mechanism = args[4] if len(args) > 4 else None
        jaas = scram_jaas_from_env(mechanism or "SCRAM-SHA-512")
        jobs.run_loan_events_job(spark, read_topic_bounded(spark, servers, topic, protocol, mechanism, jaas), out)
    elif command == "events-table":
        topic = args[2] if len(args) > 2 else "loan-applications"
        jobs.run_loan_events_job(spark, read_topic_table(spark, args[0], topic), args[1])
    elif command == "publish":
        jobs.run_event_file_publish(spark, read_jsonl_files(spark, args[0]), topic_path=args[1])
    elif command == "publish-kafka":
        path, servers, topic = args[0], args[1], args[2]
        protocol = args[3] if len(args) > 3 else None
        mechanism = args[4] if len(args) > 4 else None
        jaas = scram_jaas_from_env(mechanism or "SCRAM-SHA-512")
        options = kafka_write_options(servers, protocol, mechanism, jaas)
        jobs.run_event_file_publish(spark, read_jsonl_files(spark, path), kafka_options=options, topic=topic)
    elif command == "dashboard":
        apps_root, events_root, filters, out = args
        jobs.run_dashboard_refresh(
            spark, read_published(spark, apps_root, jobs.DAILY), read_published(spark, apps_root, jobs.MONTHLY),
            read_published(spark, events_root, jobs.EVENTS_SUMMARY), spark.read.parquet(filters), out,
        ).show(truncate=False)
    elif command == "report":
        report = next(getattr(m, args[0]) for m in (reports, jobs, merges, releases) if hasattr(m, args[0]))
        report(spark, args[1]).show(50, truncate=False)
    else:
        print(__doc__)
        return 2
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
