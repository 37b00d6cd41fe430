"""Which received exports can be loaded, and which one is each person's current export.

An export is loadable when it is a plain XML file or a zip whose chosen member ends
in ``export.xml``, and when its last characters close the root element (a file cut
off in transit does not).  Each export carries the person's whole history up to its
export date, so only one export per person is current: the newest by export date,
then by arrival, then by id.  An older export that arrives late never wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import to_instant

CLOSING_TAG = "</HealthData>"


def export_precedence() -> list[Column]:
    """Sort order that puts the export that should be current first."""
    return [
        F.col("export_instant").desc_nulls_last(),
        F.col("received_at").desc_nulls_last(),
        F.col("export_id").desc_nulls_last(),
    ]


def usable_exports(exports: DataFrame) -> DataFrame:
    """One row per export: ``usable``, the ``reason`` when not, ``export_instant`` and ``is_current``.

    The window is per person; a person has a handful of exports, so no group is large.
    """
    has_member = (
        F.col("archive_member").isNull() & F.coalesce(F.col("file_path").endswith(".xml"), F.lit(False))
    ) | F.coalesce(F.col("archive_member").endswith("export.xml"), F.lit(False))
    closed = F.coalesce(F.regexp_replace("tail_text", r"\s+$", "").endswith(CLOSING_TAG), F.lit(False))
    reason = F.when(~has_member, F.lit("no_export_member")).when(~closed, F.lit("truncated"))
    base = exports.select(
        "export_id",
        "subject_id",
        "received_at",
        reason.alias("reason"),
        to_instant("export_date").alias("export_instant"),
    ).withColumn("usable", F.col("reason").isNull())
    rank_window = Window.partitionBy("subject_id", "usable").orderBy(*export_precedence())
    ranked = base.withColumn(
        "is_current", F.col("usable") & (F.row_number().over(rank_window) == 1)
    )
    return ranked.select("export_id", "subject_id", "usable", "reason", "export_instant", "is_current", "received_at")


USABLE_EXPORTS_SQL = """
WITH base AS (
  SELECT export_id, subject_id, received_at,
    CASE
      WHEN NOT ((archive_member IS NULL AND coalesce(ends_with(file_path, '.xml'), false))
                OR coalesce(ends_with(archive_member, 'export.xml'), false)) THEN 'no_export_member'
      WHEN NOT coalesce(ends_with(regexp_replace(tail_text, '\\s+$', ''), '</HealthData>'), false) THEN 'truncated'
    END AS reason,
    CASE WHEN regexp_full_match(export_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} ?[+-]\\d{4}')
      THEN try_strptime(regexp_replace(export_date, ' ?([+-]\\d{4})$', ' \\1'), '%Y-%m-%d %H:%M:%S %z') END
      AS export_instant
  FROM exports
)
SELECT export_id, subject_id, reason IS NULL AS usable, reason, export_instant,
  (reason IS NULL AND row_number() OVER (PARTITION BY subject_id, reason IS NULL
     ORDER BY export_instant DESC NULLS LAST, received_at DESC NULLS LAST, export_id DESC) = 1) AS is_current
FROM base
"""

EXPORT_STATUS_SQL = f"SELECT export_id, subject_id, usable, reason FROM ({USABLE_EXPORTS_SQL})"
