"""Staff shift reports from form responses, and the form's store sections.

Responses keep their answers as an array of (question id, text values).  The
common questions are few and known from the form layout, so each becomes a
column by scanning that response's own array: no explode and no shuffle.
Store-specific questions stay in long form (one row per answer), which keeps
per-store exports to a single job even though their columns differ by store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import (month_date, parse_ymd_hm, render_datetime, truncate_to_second,
                                      utc_text_to_local)
from kissa.functions.numeric import lenient_long, strict_long, truncating_long
from kissa.functions.text import first_digits, remove_spaces
from kissa.operators.combine import merge_on_keys
from kissa.operators.stores import StoreDim

# Titles of the common questions and the column each becomes.
COMMON_TITLES = {
    "店舗名（シフトインした店舗）": "store",
    "スタッフナンバー（7桁）": "staff_number",
    "スタッフ名（フルネーム）": "staff_name",
    "シフトイン日時": "shift_in",
    "接客数": "customer_count",
    "対象数": "target_count",
    "未告知数": "non_announcement",
    "誘致数": "invitation",
    "非接客時間（OP / CL / 貸切 / 席利用シフト）": "non_serving_time",
    "接客時間（日中 / PICSシフト）": "serving_time",
}
# Japanese export headers of the common report columns, in export order.
EXPORT_HEADERS = [
    ("responseId", "responseId"), ("timestamp", "timestamp"), ("store_code", "店舗番号"),
    ("store", "店舗"), ("staff_number", "スタッフナンバー"), ("staff_name", "スタッフ名"),
    ("shift-in_at", "シフトイン日時"), ("customer_count", "接客数"), ("target_count", "対象数"),
    ("non-announcement", "未告知数"), ("invitation", "誘致数"),
]
REPORT_COLUMNS = ["responseId", "timestamp", "store_code", "store", "staff_number", "staff_name",
                  "shift-in_at", "customer_count", "target_count", "non-announcement", "invitation"]
LOCAL_ZONE = "Asia/Tokyo"


def form_sections(items: DataFrame) -> DataFrame:
    """Each question with the store section of the latest page break before it (0 if none).

    A page break's section is the first run of digits in its title (full-width
    digits count), 0 when it has none.  The form layout is one small fixed
    list of items, so the ordered window over it runs in a single task.
    """
    upto = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    marked = items.withColumn("_brk", F.when(F.col("kind") == "page_break", first_digits("title")))
    return (marked.withColumn("section", F.coalesce(F.last("_brk", ignorenulls=True).over(upto),
                                                    F.lit(0)).cast("long"))
            .where(F.col("kind") == "question")
            .select("position", "question_id", "title", "section"))


def common_questions(items: DataFrame) -> dict[str, str]:
    """Column name to question id for the section-0 questions, read from the form layout.

    The layout is a small fixed list, and the ids decide the output columns,
    so it is read to the driver; the first question of a repeated title wins.
    """
    rows = (form_sections(items).where((F.col("section") == 0) & F.col("title").isin(*COMMON_TITLES))
            .orderBy("position").select("title", "question_id").collect())
    out: dict[str, str] = {}
    for row in rows:
        out.setdefault(COMMON_TITLES[row["title"]], row["question_id"])
    return out


def answer_text(answers: Column, question_id: str | None) -> Column:
    """First text value of the answer to ``question_id``: '' for a non-text answer, null if unanswered."""
    if question_id is None:
        return F.lit(None).cast("string")
    hit = F.filter(answers, lambda a: a["question_id"] == F.lit(question_id))
    first = F.try_element_at(hit, F.lit(1))
    return F.when(first.isNotNull(),
                  F.coalesce(F.try_element_at(first["text_values"], F.lit(1)), F.lit("")))


def pivot_answers(responses: DataFrame, items: DataFrame) -> DataFrame:
    """One row per response with the raw text of each common question."""
    ids = common_questions(items)
    return responses.select(
        "response_id", "create_time",
        *[answer_text(F.col("answers"), ids.get(name)).alias(name) for name in COMMON_TITLES.values()])


def complete_shift_time(text: Column, submitted: Column) -> Column:
    """Shift-start text to a timestamp, taking the year from the submission when it is missing.

    Text of two tokens with two hyphens is read as ``Y-M-D H:mm``; anything
    else is read as ``M-D H:mm`` in the submission's local year.  Seconds,
    Japanese text or impossible dates give null.
    """
    tokens = F.size(F.split(F.trim(text), r"\s+"))
    hyphens = F.length(text) - F.length(F.replace(text, F.lit("-"), F.lit("")))
    full = parse_ymd_hm(text)
    yearless = parse_ymd_hm(F.concat(F.year(submitted).cast("string"), F.lit("-"), text))
    return F.when(text.isNull(), F.lit(None)).when((tokens == 2) & (hyphens == 2), full).otherwise(yearless)


def shift_reports_wide(responses: DataFrame, items: DataFrame, stores: StoreDim,
                       strict: bool = True) -> DataFrame:
    """Typed reports, before keeping the latest per shift and staff member.

    Counts go through a truncating cast, so ``12.7`` is 12; a missing or
    non-numeric staff number or count fails the job (with ``strict=False``,
    as audits need, it is null instead).  Reports without a shift start are dropped
    before that check (kept with ``strict=False``).  Invitations that are not numbers
    are 0.  Submission times are converted from UTC to local time.
    """
    def count(col: str, what: str):
        return F.when(F.col("_start").isNotNull(), strict_long(col, what)) if strict else truncating_long(col)

    ids = common_questions(items)
    a = F.col("answers")
    df = responses.select(
        F.col("response_id").alias("responseId"),
        utc_text_to_local("create_time", LOCAL_ZONE).alias("_submitted"),
        *[answer_text(a, ids.get(name)).alias(f"_{name}") for name in
          ("store", "staff_number", "staff_name", "shift_in", "customer_count", "target_count",
           "non_announcement", "invitation")])
    df = stores.code_of(df.withColumnRenamed("_store", "store"), "store")
    df = df.withColumn("_start", complete_shift_time(F.col("_shift_in"), F.col("_submitted")))
    if strict:
        df = df.where(F.col("_start").isNotNull())
    return df.select(
        "responseId", "_submitted", "store_code", "store",
        count("_staff_number", "staff number").alias("staff_number"),
        remove_spaces("_staff_name").alias("staff_name"),
        F.col("_start").alias("shift-in_at"),
        count("_customer_count", "customer count").alias("customer_count"),
        count("_target_count", "target count").alias("target_count"),
        count("_non_announcement", "non-announcement count").alias("non-announcement"),
        lenient_long("_invitation").alias("invitation"))


def latest_per_shift(wide: DataFrame) -> DataFrame:
    """The last submission (by time, then response id) per (shift start, staff number)."""
    w = Window.partitionBy("shift-in_at", "staff_number").orderBy(
        F.col("_submitted").desc(), F.col("responseId").desc())
    return wide.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def shift_report_table(wide: DataFrame) -> DataFrame:
    """Latest valid report per shift and staff member; shifts after the submission are dropped."""
    df = latest_per_shift(wide).withColumn(
        "timestamp", truncate_to_second("_submitted"))
    return df.where(F.col("shift-in_at") <= F.col("timestamp")).select(*REPORT_COLUMNS)


def staff_shift_summary(reports: DataFrame) -> DataFrame:
    """Shifts, customers, targets and invitations per staff member and month."""
    return (reports.groupBy("staff_number", month_date("shift-in_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("shifts"), F.sum("customer_count").alias("customers"),
                 F.sum("target_count").alias("targets"), F.sum("invitation").alias("invitations"),
                 F.mode("store_code", True).alias("store_code"),
                 F.max_by("staff_name", F.struct("timestamp", "responseId")).alias("staff_name")))


def report_vs_order_reconciliation(reports: DataFrame, orders_wide: DataFrame) -> DataFrame:
    """Staff-reported customers against recorded orders per store and day."""
    reported = (reports.where(F.col("shift-in_at").isNotNull() & F.col("store_code").isNotNull())
                .groupBy(F.to_date("shift-in_at").alias("date"), "store_code")
                .agg(F.sum("customer_count").alias("reported_customers")))
    ordered = (orders_wide.where(F.col("ordered_at").isNotNull() & F.col("store_code").isNotNull())
               .groupBy(F.to_date("ordered_at").alias("date"), "store_code")
               .agg(F.count(F.lit(1)).alias("orders")))
    both = merge_on_keys([reported, ordered], ["date", "store_code"])
    return both.select("date", "store_code",
                       F.coalesce("reported_customers", F.lit(0)).cast("long").alias("reported_customers"),
                       F.coalesce("orders", F.lit(0)).cast("long").alias("orders")).withColumn(
        "difference", F.col("reported_customers") - F.col("orders"))


EXPORT_COLUMNS = ["store_code", "responseId", "header", "question_id", "value"]
# Order of a store's rows in its export: by submission, then as the headers stand in a report.
EXPORT_ORDER = ["_submitted", "responseId", "_place"]


def store_report_export(reports: DataFrame, responses: DataFrame, items: DataFrame,
                        start: str | None = None) -> DataFrame:
    """Per-store report export in long form: (store, response, header, question id, value)."""
    return export_rows(reports, responses, items, start).select(*EXPORT_COLUMNS)


def export_rows(reports: DataFrame, responses: DataFrame, items: DataFrame, start: str | None = None) -> DataFrame:
    """The rows of :func:`store_report_export` with the columns that order them.

    Common columns come first under Japanese headers, as text.  Each store then
    gets its own section's questions that anyone in the form answered; a
    report without an answer to one of them still gets its row, with a null
    value.  Reports with no store code are skipped.
    """
    kept = reports.where(F.col("store_code").isNotNull())
    if start is not None:
        kept = kept.where(F.col("timestamp") > F.lit(start).cast("timestamp_ntz"))
    as_text = {
        "timestamp": render_datetime("timestamp"), "shift-in_at": render_datetime("shift-in_at"),
    }
    common = kept.select(
        "store_code", "responseId", F.col("timestamp").alias("_submitted"),
        F.posexplode(F.array(*[F.struct(F.lit(header).alias("header"),
                                     as_text.get(col, F.col(col).cast("string")).alias("value"))
                            for col, header in EXPORT_HEADERS])).alias("_place", "_h"))
    common = common.select("store_code", "responseId", "_submitted", "_place", F.col("_h.header").alias("header"),
                           F.lit(None).cast("string").alias("question_id"), F.col("_h.value").alias("value"))

    answers = responses.select(F.col("response_id").alias("responseId"),
                               F.explode("answers").alias("_a")).select(
        "responseId", F.col("_a.question_id").alias("question_id"),
        F.coalesce(F.try_element_at("_a.text_values", F.lit(1)), F.lit("")).alias("value"))
    answered = answers.select("question_id").distinct()
    store_questions = (form_sections(items).where(F.col("section") > 0)
                       .join(answered, on="question_id", how="left_semi")
                       .select(F.col("section").alias("store_code"), "question_id",
                               F.col("title").alias("header"), (len(EXPORT_HEADERS) + F.col("position")).cast("int").alias("_place")))
    slots = kept.select("store_code", "responseId", F.col("timestamp").alias("_submitted")).join(store_questions, on="store_code")
    per_store = (slots.join(answers, on=["responseId", "question_id"], how="left")
                 .select("store_code", "responseId", "_submitted", "_place", "header", "question_id", "value"))
    return common.unionByName(per_store)
