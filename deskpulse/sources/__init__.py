"""Sources and sinks: raw export readers, the label lookup, mart writers."""

from deskpulse.sources.readers import Sources, read_label_map_csv, read_source, source_path
from deskpulse.sources.writers import (
    gathered_by,
    has_work_dir,
    is_published,
    is_written,
    live_path,
    new_run_dir,
    overwrite_partitions,
    publish_mart,
    publish_view,
    read_mart,
    shared_work_dir,
    table_writer,
    write_mart,
)

__all__ = [
    "Sources",
    "read_source",
    "source_path",
    "read_label_map_csv",
    "publish_view",
    "publish_mart",
    "read_mart",
    "live_path",
    "is_published",
    "gathered_by",
    "has_work_dir",
    "write_mart",
    "is_written",
    "overwrite_partitions",
    "shared_work_dir",
    "table_writer",
    "new_run_dir",
]
