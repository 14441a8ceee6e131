"""Test ARC to WARC conversion. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import random
import uuid
import zlib
from hashlib import sha256
from pathlib import Path

from auditsift.llm.web_archives import (
    convert_arc_files,
    read_warc_files,
    resolve_revisits,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"


def record(url, block, version=1, date="19990102030405", kind="text/html", length=None):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def opening(version):
    return record(
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        version,
        kind="text/plain",
    )


def convert_archives(spark, base_dir, archives):
    for name, content in archives.items():
        (base_dir / name).write_bytes(content)
    paths = [(f"file:{base_dir / name}",) for name in archives]
    return convert_arc_files(
        table(spark, [*paths, *paths, (None,)], "path string"), str(base_dir / "warc")
    )


def test_preserves_payload_bytes_for_arc_v1_and_v2(spark, tmp_path):
    header_like_payload = b"\nhttp://inner.example/ 192.0.2.1 19990102030405 text/html 3\n\r\n\r\nWARC/1.1\r\n"
    large_payload = random.Random(0).randbytes(3 << 20)
    files = convert_archives(
        spark,
        tmp_path,
        {
            "one.arc": opening(1)
            + record(
                "http://a.example/two words",
                HTTP_RESPONSE_HEADER + header_like_payload,
                kind="text/html; charset=x",
            )
            + record(
                "dns:a.example", b"192.0.2.1", kind="text/dns", date="199901020304"
            )
            + record("ftp://a.example/", b""),
            "two.arc.gz": b"".join(
                map(
                    gzip.compress,
                    [
                        opening(2),
                        record(
                            "http://b.example/", HTTP_RESPONSE_HEADER + large_payload, 2
                        ),
                        record(
                            "http://c.example/",
                            HTTP_RESPONSE_HEADER,
                            2,
                            "19990230000000",
                        ),
                    ],
                )
            ),
        },
    )
    records = read_warc_files(files).collect()

    assert_same_rows(
        [
            (row.url, row.record_type, row.date, row.payload)
            for row in records
            if row.url
        ],
        [
            (
                "http://a.example/two%20words",
                "response",
                "1999-01-02T03:04:05Z",
                header_like_payload,
            ),
            ("dns:a.example", "resource", "1999-01-02T03:04:00Z", b"192.0.2.1"),
            ("ftp://a.example/", "resource", "1999-01-02T03:04:05Z", b""),
            ("http://b.example/", "response", "1999-01-02T03:04:05Z", large_payload),
            ("http://c.example/", "response", "1970-01-01T00:00:00Z", b""),
        ],
    )
    assert [row.record_type for row in records if not row.url] == ["warcinfo"] * 2
    assert all(
        row.intact and row.payload_digest == sha256(row.payload).hexdigest()
        for row in records
    )
    assert [
        uuid.UUID(record_id[1:-1]).version
        for record_id in {row.record_id for row in records}
    ] == [5] * 7
    assert_same_rows(files.select("n_records", "n_faults"), [(4, 0), (3, 0)])


def test_writes_gzip_member_per_record_with_standard_headers_idempotently(
    spark, tmp_path
):
    archives = {
        "a.arc": record("http://a.example/", HTTP_RESPONSE_HEADER + b"hi")
        + record("http://b.example/", HTTP_RESPONSE_HEADER)
    }
    warc_bytes = Path(
        convert_archives(spark, tmp_path, archives).first().path.removeprefix("file:")
    ).read_bytes()
    digest = sha256(HTTP_RESPONSE_HEADER + b"hi").hexdigest()
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"file:{tmp_path}/a.arc#0#{digest}")

    assert (
        zlib.decompressobj(31).decompress(warc_bytes)
        == (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{record_id}>\r\nWARC-Date: 1999-01-02T03:04:05Z\r\n"
            f"WARC-Target-URI: http://a.example/\r\nWARC-IP-Address: 192.0.2.1\r\nWARC-Block-Digest: sha256:{digest}\r\n"
            f"WARC-Payload-Digest: sha256:{sha256(b'hi').hexdigest()}\r\n"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(HTTP_RESPONSE_HEADER) + 2}\r\n\r\n"
        ).encode()
        + HTTP_RESPONSE_HEADER
        + b"hi\r\n\r\n"
    )
    convert_archives(spark, tmp_path, archives)
    assert [path.read_bytes() for path in (tmp_path / "warc").iterdir()] == [warc_bytes]


def test_duplicate_payloads_across_files_become_revisits_of_earliest_record(
    spark, tmp_path
):
    long_response = HTTP_RESPONSE_HEADER + b"x" * 100
    short_response = HTTP_RESPONSE_HEADER + b"x" * 99
    files = convert_archives(
        spark,
        tmp_path,
        {
            "a.arc": record("http://late/", long_response, date="20010101000000")
            + record("http://short/", short_response) * 2,
            "b.arc": record("http://first/", long_response)
            + record("http://tied/", long_response),
        },
    )

    resolved_df = resolve_revisits(read_warc_files(files, payloads=False))

    assert_same_rows(
        resolved_df.select(
            "url", "record_type", "payload_bytes", "original.url", "intact"
        ),
        [
            ("http://first/", "response", 100, None, True),
            *[("http://short/", "response", 99, None, True)] * 2,
            ("http://late/", "revisit", 0, "http://first/", True),
            ("http://tied/", "revisit", 0, "http://first/", True),
        ],
    )


def test_recovers_valid_records_from_corrupt_archives(spark, tmp_path):
    valid_record = record("http://good/", HTTP_RESPONSE_HEADER)
    files = convert_archives(
        spark,
        tmp_path,
        {
            "junk.arc": valid_record + b"no header\n\xff\xfe\n" + valid_record,
            "cut.arc": valid_record
            + record("http://cut/", HTTP_RESPONSE_HEADER + b"abc", length=10**15),
            "broken.arc.gz": gzip.compress(valid_record)
            + gzip.compress(valid_record)[:12],
            "empty.arc": b"",
        },
    )

    assert {
        Path(row.arc_path).name: (row.n_records, row.n_faults)
        for row in files.collect()
    } == {
        "junk.arc": (2, 1),
        "cut.arc": (2, 0),
        "broken.arc.gz": (1, 1),
        "empty.arc": (0, 0),
    }
    assert_same_rows(
        read_warc_files(files).select("url", "truncated", "intact"),
        [("http://good/", False, True)] * 4 + [("http://cut/", True, True)],
    )


def test_no_files(spark, tmp_path):
    assert (
        resolve_revisits(
            read_warc_files(convert_archives(spark, tmp_path, {}))
        ).collect()
        == []
    )
