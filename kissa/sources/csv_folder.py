"""Read a folder of CSV exports whose files differ in encoding and column order.

Archive files land over years: some in UTF-8, some in Windows code page 932,
with columns in differing order or missing.  One CSV scan over all of them
would map columns by position and silently swap values, so files are first
classified by (encoding, header) and each class is read with its own scan;
the classes are then stacked by column name.  Classification decodes each
file inside an executor; only the list of (path, encoding, header) reaches
the driver.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# Spark's name for Windows code page 932; its aliases cp932 and Shift_JIS decode some characters wrongly.
CP932 = "windows-31j"
# Python codec names of the encodings a file may use, in the order they are tried.
DEFAULT_ENCODINGS = ("utf-8", "cp932")
_SPARK_CHARSET = {"utf-8": "UTF-8", "cp932": CP932}

# Headers of the order archive files and the column each becomes.
ORDER_HEADERS = {
    "結合ID": "connected_id", "オーダーID": "order_id", "店舗名": "store", "グループ": "group_label",
    "大学/キャンパス": "university", "学年": "grade", "卒年": "graduation_year", "学部・学科": "faculty",
    "タイプ": "type", "登録日": "registered_at", "ドリンク": "drink",
}
# The same for reservations and hosted events, whose archives are all in code page 932.
RESERVATION_HEADERS = {
    "予約ID": "event_id", "イベント日": "event_day", "イベント時間": "event_time", "結合ID": "connected_id",
    "会員ID": "member_id", "店舗名": "store", "企業名": "company", "開催形式": "meetup_type", "参加可否": "status",
    "キャンセル有無": "cancel_note", "予約したきっかけ": "reservation_reason", "学年": "grade",
    "入学年月": "enrollment_year_month", "予約日": "reservation_day", "卒業年月": "graduation_year_month",
    "大学": "university", "文理": "bunri", "学部": "faculty", "専攻": "major", "性別": "gender", "出身地": "hometown",
    "満足度": "satisfaction", "参加経由": "reservation_way", "注力可否": "pickup", "部活ID": "bukatsu_id",
}
EVENT_HEADERS = {
    "予約ID": "event_id", "予約日": "event_day", "開始時間": "start_time", "終了時間": "end_time",
    "お客様企業名": "company", "店舗名": "store", "開催状態": "status", "予約形態": "event_type",
    "企業様人数": "company_attendance", "学生参加枠": "student_attendance_max", "対象卒年(Meetup)": "target",
    "タイプ(Meetup)": "meetup_type", "学生予約人数": "student_reserved", "学生参加人数": "student_attendance",
    "作成日": "created_at", "キャンセル日": "canceled_at", "注力可否": "pickup",
}
# Output column order of the order archive.
ORDER_COLUMNS = ["order_id", "connected_id", "store", "group_label", "university", "grade",
                 "graduation_year", "faculty", "type", "registered_at", "drink"]


class EmptyFolder(ValueError):
    """The folder holds no CSV file."""


class UndecodableFile(ValueError):
    """A file decodes with none of the allowed encodings."""


def _classifier(encodings: tuple[str, ...]):
    @pandas_udf("struct<encoding:string, header:string>")
    def classify(content: pd.Series) -> pd.DataFrame:
        found, headers = [], []
        for raw in content:
            enc, header = None, None
            for candidate in encodings:
                try:
                    text = bytes(raw).decode(candidate)
                except UnicodeDecodeError:
                    continue
                enc = candidate
                first = text.lstrip("﻿").split("\n", 1)[0].rstrip("\r")
                header = "\x1f".join(next(csv.reader(io.StringIO(first)), []))
                break
            found.append(enc)
            headers.append(header)
        return pd.DataFrame({"encoding": found, "header": headers})
    return classify


def classify_files(spark: SparkSession, folder: str,
                   encodings: tuple[str, ...] = DEFAULT_ENCODINGS) -> DataFrame:
    """(path, file_name, encoding, header) of every ``.csv`` file (any case) directly in ``folder``."""
    base = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]")
             .load(base))
    name = F.substring_index("path", "/", -1)
    files = files.where(F.col("path").endswith(F.concat(F.lit(base.split(":", 1)[-1] + "/"), name)))
    info = _classifier(tuple(encodings))(F.col("content"))
    return files.select("path", name.alias("file_name"), info.alias("_i")).select(
        "path", "file_name", "_i.encoding", "_i.header")


def read_csv_folder(spark: SparkSession, folder: str, headers: dict[str, str],
                    encodings: tuple[str, ...] = DEFAULT_ENCODINGS,
                    columns: list[str] | None = None) -> DataFrame:
    """Rows of every CSV file in ``folder`` as text, with ``file_name`` and 1-based ``line_no``.

    ``headers`` maps a header as written to its column name; a column missing
    from a file is null for that file's rows and unknown headers are dropped.
    ``file_name`` has its ending in lower case, however the file is named.
    ``columns`` orders the output (default: the order of ``headers``).  An
    empty folder or a file no encoding can decode is an error.
    """
    # Code page 932 is one of the Java charsets Spark accepts only with this setting.
    if spark.conf.get("spark.sql.legacy.javaCharsets", "false").lower() != "true":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    classes = classify_files(spark, folder, encodings)
    listing = (classes.groupBy("encoding", "header")
               .agg(F.sort_array(F.collect_list("path")).alias("paths")).collect())
    if not listing:
        raise EmptyFolder(f"no CSV files in {folder}")
    bad = [r for r in listing if r["encoding"] is None]
    if bad:
        raise UndecodableFile(f"files decode with none of {encodings}: {bad[0]['paths'][:5]}")
    columns = columns or list(headers.values())
    parts = []
    for row in listing:
        names = row["header"].split("\x1f")
        schema = StructType([StructField(f"_c{i}", StringType(), True) for i in range(len(names))])
        scan = (spark.read.schema(schema).option("header", True).option("multiLine", True)
                .option("escape", '"').option("encoding", _SPARK_CHARSET.get(row["encoding"], row["encoding"]))
                .csv(row["paths"]))
        keep = [F.col(f"_c{i}").alias(headers[h]) for i, h in enumerate(names) if h in headers]
        parts.append(scan.select(*keep, F.col("_metadata.file_name").alias("file_name"),
                                 F.monotonically_increasing_id().alias("_pos")))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for c in columns:
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast("string"))
    # A file is read whole by one task in multi-line mode, so positions within a
    # file are consecutive; the line is the offset from the file's first position.
    # The first positions are one row per file, aggregated map-side. They go to
    # every task, so that no row of the files has to be shuffled to meet them.
    firsts = stacked.groupBy("file_name").agg(F.min("_pos").alias("_first"))
    numbered = stacked.join(F.broadcast(firsts), on="file_name").withColumn(
        "line_no", (F.col("_pos") - F.col("_first") + 1).cast("long"))
    return numbered.select(*columns, F.regexp_replace("file_name", r"(?i)\.csv$", ".csv").alias("file_name"), "line_no")


def as_archive_feed(rows: DataFrame, schema) -> DataFrame:
    """CSV rows read by :func:`read_csv_folder` as archive rows of a feed with the declared ``schema``.

    Adds ``source = 'archive'`` and casts every column strictly, so the result
    can be stacked with the live sheet's rows and given to the feed's job.
    """
    from kissa.sources.feeds import conform
    return conform(rows.withColumn("source", F.lit("archive")), schema, "archive")
