"""Readers and writers at the edges of the jobs."""

from loanlake.sources.tables import (
    read_catalog_table, read_jdbc_table, read_published, read_table, save_catalog_table, table_path,
)
from loanlake.sources.intake import read_call_exports_csv, read_intake_csv, read_jsonl_files
from loanlake.sources.topic import (
    kafka_read_options, read_topic_bounded, read_topic_table, topic_snapshot,
)
from loanlake.sources.sinks import (
    publish_values, write_csv_export, write_json_snapshot, write_parquet_overwrite,
)

__all__ = [
    "read_catalog_table", "read_jdbc_table", "read_published", "read_table", "save_catalog_table", "table_path", "read_intake_csv", "read_call_exports_csv", "read_jsonl_files",
    "kafka_read_options", "read_topic_bounded", "read_topic_table", "topic_snapshot",
    "publish_values", "write_csv_export", "write_json_snapshot", "write_parquet_overwrite",
]
