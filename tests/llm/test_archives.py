"""Page archives: exact round trips, single records, and odd rows. All pages are made up for the tests."""

import base64
import hashlib
import io

import pytest
import zstandard

from ledgerlake.llm import archives


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_archived_pages_read_back(spark, tmp_path):
    same, long = "<p>same</p>", "<p>é</p>\r\n\r\n" * 40_000
    rows = [(3, "http://a.example/ü x", same), (1, "http://b.example/\r\nInjected: 1", same), (2, None, None), (5, "", ""), (9, "u", long), (9, "u", long), (None, "n", same), (4, "c", "once")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, payload string")
    archives.write_archives(pages, str(tmp_path / "a"))
    got = archives.read_archives(spark, str(tmp_path / "a")).collect()
    first = {same: 1, "": 2, long: 9, "once": 4}
    want = []
    for page_id, _, html in rows:
        payload, refers_to = (html or "").encode(), first[html or ""]
        refers_to = None if refers_to == page_id else refers_to
        want.append((page_id, "response" if refers_to is None else "revisit", refers_to, len(payload), sha1(payload), payload if refers_to is None else None))
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload != b"" else b"") for r in got], key=str) == sorted(want, key=str)
    assert {r.page_id: r.url for r in got}[3] == "http://a.example/%C3%BC%20x"


def test_short_repeats_are_stored_whole(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", text) for i, text in enumerate(["ab", "ab", "abcd", "abcd"])], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "a"), least_bytes=3)
    assert {r.page_id: r.refers_to for r in archives.read_archives(spark, str(tmp_path / "a")).collect()} == {0: None, 1: None, 2: None, 3: 2}


def test_no_pages_give_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert archives.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_one_record_takes_one_frame(monkeypatch):
    monkeypatch.setattr(archives, "FRAME", 1000)
    builder, records = archives.ArchiveBuilder(), {f"r{i}": f"record {i} ".encode() * (i + 1) for i in range(300)}
    for name, record in records.items():
        builder.add(name, record)
    data = builder.finish()
    # Any decompressor reads the whole archive and skips the map and the seek table.
    assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read() == b"".join(records.values())

    class Watched(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += size
            return super().read(size)

    file = Watched(data)
    reader = archives.ArchiveReader(file)
    file.taken = 0
    assert reader.record("r150") == records["r150"] and file.taken < len(data) / 20
    assert {place.record_id: record for place, record in reader.records()} == records
    with pytest.raises(KeyError):
        reader.record("r300")


def test_damage_is_noticed():
    record = archives.warc_record(1, "u", b"text", hashlib.sha1(b"other").hexdigest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(record)
    with pytest.raises(ValueError, match="seek table"):
        archives.ArchiveReader(io.BytesIO(b"not an archive at all"))
