"""Archives read back as written, equal pages stored once, damage noticed."""

import hashlib
import io

import pytest

from packline.llm import warc
from packline.llm.storage import new_folder


def test_round_trip_with_revisits(spark):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (9, None, long), (4, "c", "short"), (5, "d", "short"), (6, "e", None), (7, "f", ""), (None, "g", long)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, payload string")
    found = warc.read_archives(warc.write_archives(pages, new_folder(spark, "warc"))).collect()
    by_page = {row.record_id: row for row in found}
    assert len(found) == len(rows)
    for page, _, html in rows:
        row, payload = by_page[f"<urn:page:{'' if page is None else page}>"], (html or "").encode()
        revisit = page in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:9>") if revisit else ("response", None))
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert bytes(row.payload) == (b"" if revisit else payload)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, new_folder(spark, "warc"))).count() == 0


def test_damaged_archives_are_errors():
    first, second = (warc.record_bytes({"WARC-Type": "response", "WARC-Record-ID": name}, name.encode() * 50_000) for name in "ab")
    assert [len(record.block) for record in warc.records(io.BytesIO(first + second))] == [50_000, 50_000]
    # Deliberately damaged: cut short, and with a block that its digest does not match.
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(first + second[:-40])))
    wrong = warc.record_bytes({"WARC-Record-ID": "c"}, b"text")
    plain = warc.zlib.decompress(wrong, 31).replace(b"text", b"tent")
    pack = warc.zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="digest"):
        list(warc.records(io.BytesIO(pack.compress(plain) + pack.flush())))
