"""CSV folders, form-response pages and published tables, over small made-up files."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from kissa.sources.csv_folder import EmptyFolder, UndecodableFile, read_csv_folder
from kissa.sources.form_pages import as_response_table, read_pages, response_answers

HEADERS = {"名前": "name", "値": "value", "メモ": "memo"}


def _write(folder, name, text, encoding):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode(encoding))


def test_csv_folder_mixed_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows: a code page 932 file with characters its aliases garble, a quoted comma and newline.
    _write(folder, "a.csv", '名前,値,メモ\n髙橋①,"1,2",x\n"改\n行",3,\n', "cp932")
    _write(folder, "b.CSV", "値,名前\n5,鈴木\n6,佐藤\n", "utf-8")
    _write(folder, "c.txt", "名前,値\nignored,0\n", "utf-8")
    os.makedirs(os.path.join(folder, "sub"))
    _write(os.path.join(folder, "sub"), "d.csv", "名前,値\nnested,9\n", "utf-8")
    got = {(r.file_name, r.line_no): (r.name, r.value, r.memo)
           for r in read_csv_folder(spark, folder, HEADERS).collect()}
    assert got == {("a.csv", 1): ("髙橋①", "1,2", "x"), ("a.csv", 2): ("改\n行", "3", None),
                   ("b.csv", 1): ("鈴木", "5", None), ("b.csv", 2): ("佐藤", "6", None)}


def test_csv_rows_are_numbered_without_shuffling_them(spark):
    folder = tempfile.mkdtemp(prefix="csv-many-")
    # Made-up rows.
    for name in ("a", "b"):
        _write(folder, f"{name}.csv", "名前,値\n" + "".join(f"{name},{i}\n" for i in range(1, 50)), "utf-8")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the files were large
    try:
        rows = read_csv_folder(spark, folder, HEADERS)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert all(r.line_no == int(r.value) for r in rows.collect()) and rows.count() == 98
    finally:
        spark.conf.set(threshold, before)


def test_csv_folder_errors(spark):
    empty = tempfile.mkdtemp(prefix="csv-empty-")
    with pytest.raises(EmptyFolder):
        read_csv_folder(spark, empty, HEADERS)
    bad = tempfile.mkdtemp(prefix="csv-bad-")
    with open(os.path.join(bad, "x.csv"), "wb") as fh:
        # Made-up corrupted bytes that are not valid UTF-8.
        fh.write(b"\x82\xa0\xff\xfe\x80,\x81\n")
    with pytest.raises(UndecodableFile):
        read_csv_folder(spark, bad, HEADERS, encodings=("utf-8",))


def test_form_pages(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # Made-up responses: one text answer, one non-text answer, one response with no answers.
    page = {"responses": [
        {"responseId": "r1", "createTime": "2025-04-01T04:00:00Z",
         "answers": {"q1": {"questionId": "q1", "textAnswers": {"answers": [{"value": "a"}, {"value": "b"}]}},
                     "q2": {"questionId": "q2"}}},
        {"responseId": "r2", "createTime": "2025-04-01T05:00:00.5Z"}], "nextPageToken": "t"}
    with open(os.path.join(folder, "p0.json"), "w", encoding="utf-8") as fh:
        json.dump(page, fh)
    with open(os.path.join(folder, "p1.json"), "w", encoding="utf-8") as fh:
        json.dump({"nextPageToken": None}, fh)
    responses = read_pages(spark, folder)
    got = {(r.response_id, r.question_id): r.value for r in response_answers(responses).collect()}
    assert got == {("r1", "q1"): "a", ("r1", "q2"): "", ("r2", None): None}
    table = {r.response_id: r.answers for r in as_response_table(responses).collect()}
    assert {a.question_id: a.text_values for a in table["r1"]} == {"q1": ["a", "b"], "q2": None}


def test_csv_archive_rows_feed_the_order_job(spark):
    from kissa import schemas
    from kissa.operators.stores import StoreDim
    from kissa.plans.orders import distinct_orders, order_table, order_wide
    from kissa.sources.csv_folder import ORDER_HEADERS, as_archive_feed
    from tests.rows import STORES, feed
    folder = tempfile.mkdtemp(prefix="csv-orders-")
    # Made-up order lines in the archive's own headers.
    _write(folder, "orders_1.csv", "結合ID,オーダーID,店舗名,登録日\nu1,1,Alpha店,2025/04/01 10:00\nu1,2,Alpha店,2025-04-02 09:00:00\n",
           "utf-8")
    archive = as_archive_feed(read_csv_folder(spark, folder, ORDER_HEADERS), schemas.DRINK_ORDERS)
    got = order_table(order_wide(distinct_orders(archive, StoreDim(feed(spark, "stores", STORES))))).collect()
    assert sorted((r.order_id, r.visit_count, r.store_code) for r in got) == [(1, 1, 101), (2, 2, 101)]
    _write(folder, "orders_2.csv", "結合ID,オーダーID,店舗名,登録日\nu2,3.5,Alpha店,2025/04/01 10:00\n", "utf-8")
    with pytest.raises(Exception):
        as_archive_feed(read_csv_folder(spark, folder, ORDER_HEADERS), schemas.DRINK_ORDERS).collect()


def test_csv_reader_enables_code_page_932_itself(spark):
    spark.conf.set("spark.sql.legacy.javaCharsets", "false")
    folder = tempfile.mkdtemp(prefix="csv-cp932-")
    # Made-up row in code page 932.
    _write(folder, "a.csv", "名前,値\n髙橋,1\n", "cp932")
    assert [r.name for r in read_csv_folder(spark, folder, HEADERS).collect()] == ["髙橋"]
