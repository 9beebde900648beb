"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupt replicas."""

import gzip
import shutil
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import random_text
from truthlag.llm import fixity
from truthlag.llm.fixity import audit_replica, build_tree
from truthlag.llm.tables import TABLES
from truthlag.llm.warc import read_archive, write_archive

CAPTURED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def make_warc_record(record_id, content=None):
    content = content or random_text(record_id, 2000).encode()
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {len(content)}"
    )
    return b"\r\n\r\n".join([header.encode(), content, b""])


def flip_bit(data):
    return data[:200] + bytes([data[200] ^ 1]) + data[201:]


def build_tree_from_files(spark, folder, files):
    folder.mkdir(exist_ok=True)
    for name, records in files.items():
        (folder / name).write_bytes(b"".join(records))
    return build_tree(spark, str(folder), f"{folder}-tree")


def test_edge_case_pages_round_trip(spark, tmp_path):
    text_with_record = f"\U0001f377\r\n\r\n{make_warc_record('inner').decode()}"
    rows = [(1, "http://a.invalid/", text_with_record)] * 2
    rows += [(None, None, None), (2, "a b\r\n", random_text(1, 10**6))]
    pages = (
        make_df(spark, TABLES["pages"], rows)
        .withColumn("record", F.lit(1))
        .repartition(2)
    )
    folder = tmp_path / "with space"
    write_archive(pages, str(folder), CAPTURED_AT)
    assert_rows_equal(
        read_archive(spark, str(folder)).selectExpr("url", "string(content)"),
        [rows[0][1:], rows[1][1:], ("about:blank", ""), ("a%20b%0D%0A", rows[3][2])],
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: resource\r\n") == len(rows)
    with pytest.raises(OSError, match="cannot rename"):
        write_archive(pages, str(folder), CAPTURED_AT)


def test_read_resumes_after_corruption_and_covers_every_byte(spark, tmp_path):
    parts = [
        b"junk WARC/",
        make_warc_record("a", make_warc_record("inner")),
        make_warc_record("b")[:-9],
        make_warc_record("c"),
        b"WARC/1.",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    offsets = accumulate(map(len, parts), initial=0)
    assert_rows_equal(
        read_archive(spark, str(tmp_path)).select("offset", "length", "record_id"),
        zip(offsets, map(len, parts), [None, "<a>", None, "<c>", None]),
    )


def test_split_read_matches_whole_file_read(spark, tmp_path):
    def make_short_record(record_id):
        return make_warc_record(record_id, random_text(record_id, 100).encode())

    def make_gzip_member(data):
        return gzip.compress(data, compresslevel=0)

    for name, encode in (("a.warc", bytes), ("b.warc.gz", make_gzip_member)):
        outer_record = make_warc_record(
            "outer", b"".join(encode(make_short_record(i)) for i in range(20, 26))
        )
        parts = [
            encode(make_short_record(0)),
            encode(outer_record),
            encode(make_short_record(1))[:-9],
            b"junk" * 700,
        ]
        (tmp_path / name).write_bytes(
            b"".join(
                [
                    *parts,
                    encode(make_short_record(2)),
                    encode(make_short_record(3)),
                    b"end",
                ]
            )
        )
    (tmp_path / "c.warc").write_bytes(make_short_record(4))
    unsplit_rows = collect_rows(read_archive(spark, str(tmp_path)))
    assert len(unsplit_rows) == 13
    assert_rows_equal(
        read_archive(spark, str(tmp_path), split_bytes=2000), unsplit_rows
    )


def test_audit_locates_every_fault_type(spark, tmp_path, without_broadcasts):
    plain = [make_warc_record(i) for i in range(9)]
    gzipped = [gzip.compress(make_warc_record(i)) for i in range(10, 16)]
    files = {
        "a.warc": plain[:3],
        "b.warc": plain[3:6],
        "c.warc": plain[6:7],
        "d.warc.gz": gzipped,
    }
    corrupted_files = {
        "a.warc": [plain[0], flip_bit(plain[1]), plain[2], plain[7]],
        "b.warc": [plain[3], plain[5]],
        "d.warc.gz": [gzipped[0], flip_bit(gzipped[1]), *gzipped[2:4], gzipped[4][:50]],
        "e.warc": plain[8:],
    }
    trusted = build_tree_from_files(spark, tmp_path / "one", files)
    faults = audit_replica(
        trusted, build_tree_from_files(spark, tmp_path / "two", corrupted_files)
    )
    expected = {
        "changed": [1, 4, 11, 14],
        "moved": [5],
        "missing": [6, 15],
        "unexpected": [7, 8],
    }
    assert_rows_equal(
        faults.select("record_id", "fault"),
        [
            (f"<{record_id}>", fault)
            for fault, ids in expected.items()
            for record_id in ids
        ],
    )
    locations = collect_rows(faults.select("file", "offset", "length"))
    assert ("d.warc.gz", len(gzipped[0]), len(gzipped[1])) in locations


def test_audit_skips_matching_subtrees(spark, tmp_path, monkeypatch):
    records = [make_warc_record(i) for i in range(120)]
    trusted = build_tree_from_files(
        spark, tmp_path / "one", {"a.warc": records[:60], "b.warc": records[60:]}
    )
    replica = build_tree_from_files(
        spark, shutil.copytree(tmp_path / "one", tmp_path / "copy"), {}
    )
    records[90] = flip_bit(records[90])
    corrupted = build_tree_from_files(
        spark, tmp_path / "two", {"a.warc": records[:60], "b.warc": records[60:]}
    )
    assert trusted.root() == replica.root() != corrupted.root()
    assert audit_replica(trusted, replica).isEmpty()

    compared_counts = []
    original_differing = fixity._differing

    def spy_differing(expected, actual, depth):
        compared_counts.append(expected.count())
        return original_differing(expected, actual, depth)

    monkeypatch.setattr(fixity, "_differing", spy_differing)
    assert_rows_equal(audit_replica(trusted, corrupted).select("record_id"), [["<90>"]])
    assert compared_counts[-1] < len(records) / 10


def test_empty_archives_are_equal(spark, tmp_path):
    write_archive(
        make_df(spark, TABLES["pages"], []), str(tmp_path / "none"), CAPTURED_AT
    )
    tree = build_tree_from_files(spark, tmp_path / "none", {})
    assert tree.root() is None and audit_replica(tree, tree).isEmpty()
