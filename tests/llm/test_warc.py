import gzip
import hashlib
from pathlib import Path

from barlytics.llm import warc

LONG = "<p>" + "é" * 60


def test_archives_round_trip(spark, out_dir):
    rows = [(5, "http://a/ b\n", LONG), (3, None, LONG), (3, None, LONG), (9, "http://c", LONG), (1, "u", None), (2, "u", ""),
            (4, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\0" * 40_000), (None, "u", LONG)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_streams(warc.with_first_copy(pages), f"{out_dir}/raw", archive_bytes=400)
    warc.normalise(spark, f"{out_dir}/raw", f"{out_dir}/records")
    got = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.read_archives(spark, f"{out_dir}/records").collect()]
    want = []
    for key, _, html in rows:
        data = (html or "").encode()
        refers = 3 if html == LONG and key != 3 else None
        want.append((str(key), len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(got, key=str) == sorted(want, key=str)

    # Each index line leads to one record that can be inflated alone.
    n = 0
    for index in Path(out_dir, "records").glob("file=*.idx/part-*"):
        folder = Path(str(index.parent).removesuffix(".idx") + ".warc.gz")
        data = next(folder.glob("part-*")).read_bytes()
        assert gzip.decompress(data).count(b"WARC-Record-ID") >= 1
        for line in index.read_text().rstrip("\0").splitlines():
            name, at, size = line.rsplit(" ", 2)
            member = gzip.decompress(data[int(at):int(at) + int(size)])
            assert member.startswith(b"WARC/1.1\r\n") and name.encode() in member
            n += 1
    assert n == len(rows)
    for raw in Path(out_dir, "raw").glob("part-*"):
        assert gzip.decompress(raw.read_bytes()).startswith(b"WARC/1.1")


def test_no_pages(spark, out_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_streams(warc.with_first_copy(pages), f"{out_dir}/raw")
    warc.normalise(spark, f"{out_dir}/raw", f"{out_dir}/records")
    assert warc.read_archives(spark, f"{out_dir}/records").count() == 0
