"""Bronze: the extract unchanged plus lineage columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_audit_columns(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Append the load time (one value per load), the source file and the layer."""
    return df.withColumns({
        "_ingested_at": F.lit(loaded_at).cast("timestamp"),
        "_source_file": F.col("_metadata.file_path"),
        "_layer": F.lit("bronze"),
    })


def load_time() -> dt.datetime:
    """The timestamp stamped on every row of one load, truncated to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
