"""Fetching in ranges, against a stand-in for the server's answers."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import file_ranges


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
@pytest.mark.parametrize("content", [b"a\r\n\n\xff\xc3\xa9 long line\n\n", b"no break", b"\n", b"x\ny"])
def test_lines_are_joined_at_the_borders(spark, size, content):
    ranges = [("L", "f", i, content[i : i + size]) for i in range(0, len(content), size)]
    got = file_ranges.join_ranges(spark.createDataFrame(ranges, file_ranges.RANGES)).orderBy("line_no").collect()
    lines = content.split(b"\n")
    lines = lines if lines[-1] else lines[:-1]
    assert [bytes(r.value) for r in got] == lines and [r.line_no for r in got] == list(range(len(lines)))
    assert [r.first_byte for r in got] == [sum(len(x) + 1 for x in lines[:i]) for i in range(len(lines))]


class Server:
    """Answers as a web server would for one file of 25 bytes."""

    content, status = bytes(range(25)), 206

    def __call__(self, request, timeout):
        self.asked = request
        return self

    def __enter__(self):
        self.headers = {"Content-Length": "25"}
        return self

    def __exit__(self, *_):
        return None

    def read(self):
        first, last = self.asked.headers["Range"].removeprefix("bytes=").split("-")
        return self.content[int(first) : int(last) + 1]


def test_ranges_cover_the_file(monkeypatch):
    server = Server()
    monkeypatch.setattr(file_ranges.urllib.request, "urlopen", server)
    reader = file_ranges.FileRangesReader({"base_url": "http://host/x/", "load_id": "L", "files": '["a b.csv"]', "range_bytes": "10"})
    rows = [row for p in reader.partitions() for row in reader.read(p)]
    assert [(r[2], len(r[3])) for r in rows] == [(0, 10), (10, 10), (20, 5)] and b"".join(r[3] for r in rows) == server.content
    assert server.asked.full_url == "http://host/x/a%20b.csv"
    server.content = bytes(3)
    with pytest.raises(OSError, match="10 bytes"):
        list(reader.read(reader.partitions()[0]))
    server.status = 200
    with pytest.raises(OSError, match="HTTP 200"):
        list(reader.read(reader.partitions()[0]))
