"""Archives as other programs write them."""

import gzip
import hashlib

from clickmill.llm.warc import read_archives


def record(headers, block):
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_missing_fields_other_digests_and_other_records(spark, tmp_path):
    """A made-up archive with a request, metadata, a bare response and revisits with and without sizes."""
    page = b"<html>hello</html>"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    sha256 = hashlib.sha256(page).hexdigest()
    records = [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:a>"}, b"software: x"),
        ({"WARC-Type": "request", "WARC-Record-ID": "<urn:b>"}, b"GET / HTTP/1.1\r\n\r\n"),
        ({"warc-type": "response", "WARC-Record-ID": "<urn:c>", "WARC-Target-URI": "http://a/"}, http + page),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:d>", "WARC-Payload-Digest": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"}, http),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:e>", "WARC-Payload-Digest": f"SHA-256:{sha256.upper()}"},
         b"HTTP/1.1 200 OK\r\ncontent-length: 18\r\n\r\n"),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:f>"}, b""),
        ({"WARC-Type": "metadata", "WARC-Record-ID": "<urn:g>"}, b"x: y"),
    ]
    path = tmp_path / "others.warc.gz"
    path.write_bytes(b"".join(record(*entry) for entry in records))
    files = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, size bigint")
    for range_bytes in (1 << 20, 100):
        found = {row.record_id: (row.url, row.record_type, row.payload_bytes, row.payload_digest, row.html)
                 for row in read_archives(files, range_bytes).collect()}
        assert found == {
            "<urn:c>": ("http://a/", "response", len(page), sha256, page.decode()),
            "<urn:d>": (None, "revisit", None, None, None), "<urn:e>": (None, "revisit", 18, sha256, None),
            "<urn:f>": (None, "revisit", None, None, None),
        }
