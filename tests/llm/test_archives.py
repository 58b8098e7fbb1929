"""ARC files written by the test, converted and read back."""

import gzip
import hashlib
import os

from churnlens.llm.archives import as_warc, read_arc, read_warc, write_warc

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, fields, captures):
    about = b"%d 0 Made-up\n%s\n" % (version, fields)
    middle = b"" if version == 1 else b"200 - - 0 x.arc "
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %s%d\n%s\n" % (middle, len(about), about)
    for url, date, payload in captures:
        content = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n" + payload
        out += b"%s 192.0.2.7 %s text/html %s%d\n%s\n" % (url, date, middle, len(content), content)
    return out


def test_conversion_keeps_payloads_and_marks_revisits(spark, scratch_dir):
    long = b"same page\n" * 20
    odd = [b"", b"ends in\r\n", b"\n\nhttp://x.example 1 2 3 4\n\n", b"WARC/1.0\r\n\r\n", b"\xff\x00\r\n\r\n", b"x" * 300_000, b"short", b"short"]
    one = [(b"http://a.example/%d" % i, b"200101010000%02d" % i, p) for i, p in enumerate([*odd, long])]
    two = [(b"http://b.example/with blank", b"20010101000059", long), (b"http://b.example/", b"20010101000058", b"other" * 40)]
    os.makedirs(f"{scratch_dir}/arc")
    for name, data in (("one", arc(1, V1, one)), ("two", arc(2, V2, two)), ("empty", b"")):
        with gzip.open(f"{scratch_dir}/arc/{name}.arc.gz", "wb") as file:
            file.write(data)
    responses = read_arc(spark, f"{scratch_dir}/arc")
    assert sorted(bytes(r.payload) for r in responses.collect()) == sorted(p for _, _, p in one + two)

    write_warc(as_warc(responses), f"{scratch_dir}/warc")
    records = {r.url.encode(): r for r in read_warc(spark, f"{scratch_dir}/warc").collect()}
    assert len(records) == len(one) + len(two)
    for url, date, payload in one + two:
        r = records[url]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.date.translate({ord(c): None for c in "-:TZ"}).encode() == date
        assert r.type == ("revisit" if url.endswith(b"blank") else "response")
        if r.type == "response":
            assert bytes(r.block).endswith(b"\r\n\r\n" + payload)
    revisit = records[b"http://b.example/with blank"]
    assert revisit.refers_to == records[b"http://a.example/8"].record_id
    assert revisit.refers_to_date == "2001-01-01T00:00:08Z"
