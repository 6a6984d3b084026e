import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from faultwatch.llm import frames
from faultwatch.llm.warc_captures import assemble_captures, metadata_value
from faultwatch.llm.warc_reader import read_records, split_records
from faultwatch.llm.warc_writer import write_archives
from tests.llm.corpora import collect_by_id

CAPTURE_SCHEMA = (
    "capture_id long, url string, captured_at timestamp, request_head string,"
    " response_head string, payload binary, metadata map<string, string>, key string"
)
CAPTURED_AT = datetime(2024, 1, 15, 12, tzinfo=timezone.utc)


# All HTTP exchanges and WARC records in this file are synthetic.
def make_capture(
    capture_id, payload, url="http://example.com/", request="GET / HTTP/1.1"
):
    return (
        capture_id,
        url,
        CAPTURED_AT,
        request,
        "HTTP/1.1 200 OK",
        payload,
        {"n": str(capture_id)},
        "clash",
    )


def record(
    record_type, record_id, *concurrent_ids, block=b"body", length=None, refers_to=None
) -> bytes:
    lines = ["WARC/1.0", f"warc-type: {record_type}", f"WARC-Record-ID: <{record_id}>"]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [f"WARC-Refers-To: <{refers_to}>"] if refers_to else []
    lines.append(f"Content-Length: {len(block) if length is None else length}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(spark, output_dir, rows):
    write_archives(
        spark.createDataFrame(rows, CAPTURE_SCHEMA).repartition(3), str(output_dir)
    )
    return assemble_captures(read_records(spark, str(output_dir)))


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_round_trip_preserves_captures(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    nested_warc = b"\r\n\r\n" + record("response", "inner") * 3
    payloads = [
        b"x" * 100,
        b"x" * 100,
        b"y" * 99,
        b"y" * 99,
        None,
        b"",
        nested_warc,
        bytes(range(256)),
    ]
    rows = [make_capture(n, payload) for n, payload in enumerate(payloads)]
    rows += [
        make_capture(8, b"x" * 100, url=None, request=None),
        make_capture(9, b"z", url="a\r\nb: c"),
    ]
    captures = round_trip(spark, tmp_path / "out", [*rows, rows[0], rows[1]])
    actual = (
        captures.withColumn("n", metadata_value("n").cast("int")).toArrow().sort_by("n")
    )

    assert actual["n"].to_pylist() == list(range(10))
    assert set(actual["captured_at"].to_pylist()) == {CAPTURED_AT}
    assert actual["url"].to_pylist()[8:] == [None, "a%0D%0Ab: c"]
    for row, result in zip(rows, actual.to_pylist()):
        stored_record, payload = result["original"] or result["response"], row[5] or b""
        assert result["response"]["record_type"] == (
            "revisit" if row[0] in (1, 8) else "response"
        )
        assert stored_record["payload"] == payload and stored_record["intact"]
        assert stored_record["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert (
            result["response"]["declared_digest"]
            == f"sha256:{stored_record['payload_digest']}"
        )
        assert [r["http_head"] for r in result["requests"]] == (
            [row[3]] if row[3] else []
        )
        assert len(result["metadata"]) == 1


def test_each_record_is_one_gzip_member_even_with_large_payload(spark, tmp_path):
    captures = round_trip(
        spark, tmp_path / "out", [(*make_capture(1, b"v" * (17 << 20))[:6], None, "")]
    )
    assert captures.select("response.payload_bytes").first()[0] == 17 << 20
    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [member[:10] for member in members if member] == [b"WARC/1.1\r\n"] * 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []).count() == 0


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    first_file_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("response", "r1", "q1"),
        record("response", "r2"),
        record("request", "lost"),
        record("revisit", "v1", refers_to="r2"),
        record("revisit", "v2", refers_to="elsewhere"),
    ]
    second_file_records = [
        record("metadata", "m1", "q1"),
        record("request", "q2", "r2"),
        record("metadata", "m2", "r2", "q2"),
        record("metadata", "m3", "r2"),
        record("metadata", "m4", "lost"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_file_records))
    )
    (tmp_path / "b.warc").write_bytes(b"".join(second_file_records))
    captures = collect_by_id(
        assemble_captures(read_records(spark, str(tmp_path))), "capture_id"
    )

    def format_record_ids(row):
        records = [row.response, *row.requests, *row.metadata, row.original]
        return " ".join(rec.record_id.strip("<>") for rec in records if rec)

    assert {
        capture_id.strip("<>"): format_record_ids(row)
        for capture_id, row in captures.items()
    } == {
        "r1": "r1 q1 m1",
        "r2": "r2 q2 m2 m3",
        "lost": "lost m4",
        "v1": "v1 r2",
        "v2": "v2",
    }


def test_deduplicates_records_and_prefers_intact_copies(spark, tmp_path):
    intact_records = [
        record("response", "r"),
        record("request", "q", "r"),
        record("metadata", "m", "q"),
    ]
    corrupt_records = [
        record("response", "r", length=2),
        record("request", "q", "r", length=2),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(intact_records * 2000))
    (tmp_path / "b.warc").write_bytes(b"".join(corrupt_records * 2000))
    [capture] = assemble_captures(read_records(spark, str(tmp_path))).collect()
    records = [capture.response, *capture.requests, *capture.metadata]
    assert [rec.record_id for rec in records] == ["<r>", "<q>", "<m>"]
    assert all(rec.intact for rec in records)


def test_oversized_capture_is_split_into_parts(spark, tmp_path):
    metadata_records = [record("metadata", f"m{n:03d}", "r") for n in range(300)]
    other_records = [
        record("response", "r"),
        record("request", "q", "r"),
        record("response", "quiet"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(metadata_records + other_records))
    captures = assemble_captures(
        read_records(spark, str(tmp_path)), part_records=20
    ).collect()
    capture_parts = [row for row in captures if row.capture_id == "<r>"]

    assert [row.part for row in captures if row.capture_id == "<quiet>"] == [0]
    assert [row.part for row in capture_parts if row.response] == [0]
    assert max(len(row.metadata) for row in capture_parts) <= 40
    record_ids = [
        rec.record_id for row in capture_parts for rec in (*row.metadata, *row.requests)
    ]
    assert sorted(record_ids) == [*(f"<m{n:03d}>" for n in range(300)), "<q>"]


@pytest.mark.parametrize(
    "cut", [lambda data: [data], lambda data: data.split(b"\r\n\r\nWARC/1.")]
)
def test_parsing_resumes_after_corrupt_record(cut):
    lengths = [None, 2, None, "many", 10**9, None, 9]
    archive = b"junk" + b"".join(
        record("resource", "r", length=length) for length in lengths
    )
    records = list(split_records(cut(archive[:-6])))
    assert [intact for _, _, intact in records] == [
        length is None for length in lengths
    ]
    assert [block for _, block, _ in records] == [b"body"] * 6 + [b"bo"]
