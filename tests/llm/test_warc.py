"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupt files."""

import gzip
import hashlib
import random

import pytest

from fareloom.llm.queries import archive_round_trip
from fareloom.llm.warc import read_archives, write_archives
from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support import bag, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(payload: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: %d\r\n\r\n"
    return header % len(payload) + payload + b"\r\n\r\n"


def stored_member(content: bytes) -> bytes:
    """Return an uncompressed gzip member, so magic bytes in ``content`` appear verbatim."""
    return gzip.compress(content, compresslevel=0)


@pytest.mark.parametrize(
    ("name", "pack"), [("a b.warc", bytes), ("a%b.warc.gz", stored_member)]
)
@pytest.mark.parametrize("split_bytes", [37, 1000, 2**20])
def test_records_embedded_in_payloads_are_not_parsed(
    spark, tmp_path, name, pack, split_bytes
):
    inner = pack(make_warc_record(b"inner"))
    payloads = [
        b"",
        inner * 30,
        b"WARC/1.0\r\n" * 50,
        pack(make_warc_record(inner)),
        b"\x1f\x8b\x08" * 20,
    ]
    # This embedded record ends at the same offset as its enclosing record, so both are followed
    # by the same chain of real records.
    payloads += [
        make_warc_record(b"merging")[:-4],
        *(b"plain %d" % n for n in range(40)),
    ]
    packed_records = [pack(make_warc_record(payload)) for payload in payloads]
    (tmp_path / name).write_bytes(b"".join(packed_records))

    records = (
        read_archives(spark, str(tmp_path), split_bytes).orderBy("offset").collect()
    )
    assert [bytes(row.payload) for row in records] == payloads
    assert [row.length for row in records] == list(map(len, packed_records))
    assert {(row.record_type, row.fields["note"]) for row in records} == {
        ("resource", "one two")
    }


def test_corruption_is_reported_at_first_unreadable_offset(spark, tmp_path):
    valid_record = make_warc_record(b"good")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record(valid_record * 3)[:-20]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(valid_record * 2) + gzip.compress(valid_record)[:-3]
    )
    records = read_archives(spark, str(tmp_path), split_bytes=50).collect()
    assert bag(
        (r.archive.rpartition("/")[2], r.offset, r.record_type) for r in records
    ) == bag(
        [
            ("cut.warc", 0, "resource"),
            ("cut.warc", len(valid_record), "unreadable"),
            ("junk.warc", 0, "unreadable"),
            *[("whole.warc.gz", 0, "resource")] * 2,
            ("whole.warc.gz", len(gzip.compress(valid_record * 2)), "unreadable"),
        ]
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_round_trip_preserves_pages(spark, tmp_path, compressed):
    rng = random.Random(17)
    embedded = make_warc_record(b"x").decode()
    pages = [
        (n, f"http://example.org/{n}", generate_random_text(rng, n) + embedded)
        for n in range(60)
    ]
    folder = tmp_path / "new archives"
    written = write_archives(
        make_df(spark, PAGES_SCHEMA, pages).repartition(2), str(folder), compressed
    )
    assert sum(row.n_records for row in written.collect()) == len(pages)
    assert {path.name for path in folder.iterdir()} == {
        row.name for row in written.collect()
    }

    records = read_archives(spark, str(folder), split_bytes=3000).collect()
    assert bag(
        (
            int(row.fields["page-id"]),
            row.fields["warc-target-uri"],
            bytes(row.payload).decode(),
        )
        for row in records
    ) == bag(pages)
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, pages), str(folder))


def test_round_trip_handles_revisits_and_edge_cases(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_page = generate_random_text(random.Random(18), 600_000)
    cases = [
        ((7, "u", at_threshold), "revisit", 2),
        ((2, "u\r\nWARC-Type: evil", at_threshold), "response", None),
        ((None, None, at_threshold), "revisit", 2),
        *[((n, "u", below_threshold), "response", None) for n in (3, 4)],
        ((5, "", None), "response", None),
        ((6, "ü", ""), "response", None),
        *[((8, "u", long_page), "response", None)] * 2,
        *[((9, "u", long_page), "revisit", 8)] * 2,
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [page for page, _, _ in cases])
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for (_, _, html), _, _ in cases]
    assert bag(archive_round_trip(spark, str(tmp_path))) == bag(
        (
            page[0],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for (page, record_type, refers_to), payload in zip(cases, payloads)
    )


def test_round_trip_handles_empty_table(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).collect() == []
