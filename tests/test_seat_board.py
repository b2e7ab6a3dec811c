"""The seat board is the same however its streams are cut, and a restart counts no seat twice."""

from __future__ import annotations

from pathlib import Path

from kissa.streaming.seat_board import follow_bookings, follow_events, seat_board
from tests.rows import feed

# Made-up events: one open, one called off later, one without reservations.
EVENTS = [dict(event_id=1, status="予約受付中", company="A", store="S", student_attendance_max=2, source="archive", file_name="a", line_no=1),
          dict(event_id=2, status="予約受付中", company="A", student_attendance_max=5, source="archive", file_name="a", line_no=2),
          dict(event_id=3, status="予約受付中", company="B", student_attendance_max=4, source="sheet", line_no=1),
          dict(event_id=2, status="キャンセル", company="A", student_attendance_max=5, source="sheet", line_no=2),
          dict(status="予約受付中", company="B", student_attendance_max=4, source="sheet", line_no=3)]


def booking(event, member, status, line, file=None, note=None):
    return dict(event_id=event, member_id=member, status=status, cancel_note=note, line_no=line, file_name=file,
                source="archive" if file else "sheet")


BOOKINGS = [booking(1, 7, "参加予定", 1, "a"), booking(1, 8, "参加予定", 2, "a"), booking(1, 8, "参加予定", 1, "b"),
            booking(1, 9, "参加", 2, "b"), booking(1, 7, "キャンセル", 1), booking(1, 10, "参加予定", 2),
            booking(1, 11, "参加予定", 3, "b", note="キャンセル"), booking(2, 7, "参加予定", 3, "a"),
            booking(3, 7, "参加予定", 3), booking(99, 7, "参加予定", 4)]
EXCLUSIONS = [{"meetup_id": 3}, {"meetup_id": None}]
BOARD = [(1, "A", "S", 2, 3, -1), (3, "B", None, 4, 0, 4)]


def land(spark, folder: Path, name: str, records: list[dict]) -> None:
    for record in records:  # a file each, read in this order
        feed(spark, name, [record]).coalesce(1).write.mode("append").parquet(str(folder))


def seats(spark, root: Path) -> list[tuple]:
    return sorted(map(tuple, seat_board(spark, str(root)).collect()))


def test_any_cut_and_restart_gives_the_same_board(spark, tmp_path):
    exclusions = feed(spark, "meetup_exclusions", EXCLUSIONS)
    booked, held, root = tmp_path / "booked", tmp_path / "held", tmp_path / "board"
    assert seats(spark, root) == []
    land(spark, booked, "meetup_reservations", BOOKINGS[::-1][:6])
    follow_bookings(spark, str(booked), exclusions, str(root), files_per_batch=2)
    assert seats(spark, root) == []  # the events are behind
    land(spark, held, "hosted_events", EVENTS[::-1])
    follow_events(spark, str(held), str(root), files_per_batch=3)
    land(spark, booked, "meetup_reservations", BOOKINGS[::-1][6:])
    follow_bookings(spark, str(booked), exclusions, str(root), files_per_batch=3)
    assert seats(spark, root) == BOARD

    # A stop after the last micro-batch was written and before that was recorded: it runs once more.
    commits = root / "_progress" / "bookings" / "commits"
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    follow_bookings(spark, str(booked), exclusions, str(root))
    assert last.exists() and seats(spark, root) == BOARD

    whole = tmp_path / "whole"
    follow_events(spark, str(held), str(whole))
    follow_bookings(spark, str(booked), exclusions, str(whole))
    assert seats(spark, whole) == BOARD
