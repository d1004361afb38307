"""Test WARC round trips, parsing of hand-written files, and capture assembly from links in any direction."""

import base64
import gzip
import hashlib
import uuid
import zlib

from quakelight.llm.captures import assemble_captures
from quakelight.llm.queries import archived_pages
from quakelight.llm.warc import read_archives, write_archives
from tests.llm.corpus import make_random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, part string"
)

# Synthetic payload that mimics the boundary between two WARC records.
HTML_WITH_WARC_HEADER = (
    "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def make_warc_record(
    record_type: str, record_id: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_duplicates_become_revisits_of_smallest_id(
    spark, table, tmp_path
):
    pages = {
        9: HTML_WITH_WARC_HEADER,
        -3: HTML_WITH_WARC_HEADER,
        4: HTML_WITH_WARC_HEADER,
        None: HTML_WITH_WARC_HEADER,
        6: None,
        5: "",
        7: make_random_text(1, 400_000),
        8: "\r\n\r\nx",
    }
    url = "http://a.example/\r\nWARC-Type: x"
    rows = [
        (page_id, url if page_id != 5 else None, html)
        for page_id, html in pages.items()
    ]
    column_conflict_df = table(
        [(*row, "own") for row in rows + rows[:2]], f"{PAGES_SCHEMA}, payload string"
    )
    column_conflict_df.write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id: int | None) -> tuple:
        payload = (pages[page_id] or "").encode()
        original_id = {9: -3, 4: -3, None: -3, 6: 5}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
            3,
        )

    actual = archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(make_expected_row, pages), key=repr
    )


def test_writes_records_as_gzip_members_in_size_bounded_files(spark, table, tmp_path):
    rows = [
        (page_id, f"https://a.example/{page_id}?q#top", make_random_text(page_id, 300))
        for page_id in range(40)
    ]
    output_dir = tmp_path / "two words"
    manifest = write_archives(
        table(rows, PAGES_SCHEMA), str(output_dir), archive_bytes=4000
    ).collect()
    files = sorted(output_dir.iterdir())
    assert (
        len(files) == len(manifest) > 15
        and sum(row.n_records for row in manifest) == 120
    )
    assert sum(row.n_bytes for row in manifest) == sum(
        file.stat().st_size for file in files
    )
    first_member = zlib.decompressobj(31).decompress(files[0].read_bytes())
    assert first_member.startswith(b"WARC/1.1\r\n") and first_member.endswith(
        b"Host: a.example\r\n\r\n\r\n\r\n"
    )

    captures = assemble_captures(read_archives(spark, str(output_dir))).collect()
    assert {
        (row.response.target_uri, row.response.payload.decode()) for row in captures
    } == {row[1:] for row in rows}
    for capture_id, _, response, (request,), (metadata,) in captures:
        page_id = int(metadata.payload.split()[1])
        assert (
            request.http_head.startswith(f"GET /{page_id}?q HTTP/1.1")
            and response.target_uri == rows[page_id][1]
        )
        assert uuid.UUID(capture_id.strip("<>")).version == 3
        assert (
            response.declared_digest
            == "sha1:"
            + base64.b32encode(hashlib.sha1(response.payload).digest()).decode()
        )


def test_reads_valid_records_from_third_party_and_corrupt_files(spark, tmp_path):
    extra_headers = "WARC-Concurrent-To: <q>\r\nWARC-Concurrent-To: <m>\r\nX-Note: folded\r\n  line\r\n"
    response = make_warc_record(
        "response",
        "r",
        b"HTTP/1.0 200 OK\n\n\xff\r\n\r\n",
        f"{extra_headers}Content-Type: application/http\r\n",
    )
    valid_warc = make_warc_record("warcinfo", "i", b"software: none") + response
    # The last three files are intentionally corrupt.
    files = {
        "plain.warc": valid_warc,
        "one-member.warc.gz": gzip.compress(valid_warc),
        "ignored.txt": valid_warc,
    }
    files |= {
        "cut.warc": valid_warc + response[:-9],
        "cut.warc.gz": gzip.compress(valid_warc) + gzip.compress(response)[:30],
    }
    files |= {"garbled.warc.gz": gzip.compress(valid_warc) + b"no gzip member"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    rows = read_archives(spark, str(tmp_path)).collect()

    responses = [
        (row.payload, row.concurrent_to, row.other_fields)
        for row in rows
        if row.record_type == "response"
    ]
    assert (
        responses == [(b"\xff\r\n\r\n", ["<q>", "<m>"], {"x-note": "folded line"})] * 5
    )
    corrupt_records = {
        (row.archive.rpartition("/")[2], row.position)
        for row in rows
        if row.record_type == "damaged"
    }
    assert corrupt_records == {(name, 2) for name in list(files)[3:]}


def test_decodes_chunked_bodies_and_leaves_other_bodies_unchanged(spark, tmp_path):
    chunked_body = (
        b"4\r\n<p>\n\r\nA;name=x\r\n0\r\n\r\nrest.\r\n0\r\nTrailer: y\r\n\r\n"
    )
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    cases = {
        "whole": (chunked_header + chunked_body, b"<p>\n0\r\n\r\nrest."),
        "empty": (chunked_header + b"0\r\n\r\n", b""),
        "joined_by_the_crawler": (chunked_header + b"face\nof it", b"face\nof it"),
        "cut_off": (chunked_header + chunked_body[:12], chunked_body[:12]),
        "not_declared": (b"HTTP/1.1 200 OK\r\n\r\n" + chunked_body, chunked_body),
    }
    content_type_header = "Content-Type: application/http\r\n"
    records = [
        make_warc_record("response", name, block, content_type_header)
        for name, (block, _) in cases.items()
    ]
    (tmp_path / "chunks.warc").write_bytes(b"".join(records))
    actual = dict(
        read_archives(spark, str(tmp_path)).select("record_id", "payload").collect()
    )
    assert actual == {f"<{name}>": payload for name, (_, payload) in cases.items()}


def test_groups_records_into_captures_regardless_of_link_direction(table):
    records = [
        *[("a", "response", []), ("a-q", "request", ["a"]), ("a-m", "metadata", ["a"])]
        * 2,
        *[("b", "revisit", ["b-q"]), ("b-q", "request", None)],
        *[("b-m2", "metadata", ["b-q"]), ("b-m1", "metadata", ["c", "b"])],
        *[
            ("c", "resource", [None]),
            ("lost-q", "request", ["lost"]),
            ("lost-m", "metadata", ["lost"]),
        ],
        *[
            ("alone", "request", []),
            ("info", "warcinfo", []),
            (None, "response", []),
            ("untyped", None, ["a"]),
        ],
    ]
    captures = assemble_captures(
        table([(*row, "own") for row in records], RECORDS_SCHEMA)
    ).collect()
    assert sorted(
        (
            capture_id,
            part,
            response and response.part,
            [row.record_id for row in requests + metadata],
        )
        for capture_id, part, response, requests, metadata in captures
    ) == [
        ("a", 0, "own", ["a-q", "a-m"]),
        ("alone", 0, None, ["alone"]),
        ("b", 0, "own", ["b-q", "b-m1", "b-m2"]),
        ("c", 0, "own", []),
        ("lost", 0, None, ["lost-q", "lost-m"]),
    ]


def test_splits_oversized_capture_across_rows(table):
    records = [
        ("a", "response", [], None),
        *((f"m{index}", "metadata", ["a"], None) for index in range(500)),
    ]
    rows = assemble_captures(
        table(records, RECORDS_SCHEMA), companions_per_row=50
    ).collect()
    assert sorted(row.part for row in rows) == list(range(10)) and all(
        row.response for row in rows
    )
    assert (
        sum(len(row.metadata) for row in rows) == 500
        and max(len(row.metadata) for row in rows) < 80
    )
