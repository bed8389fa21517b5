"""Archives of web pages: exact round trips, revisits, foreign archives and damage."""

import hashlib
import os

import pytest
import zstandard

from pagetally.llm.warc import DICTIONARY_FRAME, read_archives, record_bytes, write_archives

SCHEMA = "page_id long, url string, html string, digest string, payload int, largest int"


def table(spark, rows):
    return spark.createDataFrame([(*x, "a", 1, 2) for x in rows], SCHEMA).repartition(3)


def number(uri):
    return int(uri.removeprefix("urn:page:")) if uri and uri != "urn:page:" else None


def test_pages_come_back_whole(spark, scratch):
    """Made-up pages: copies, short and empty ones, line ends, NUL, a long one and odd addresses."""
    long = "<p>Straße\r\n\r\n\0" * 90
    rows = [(i, f"http://example.org/{i}", f"<html>{i}</html>" * 80) for i in range(200)]
    rows += [(i, None, long) for i in range(300, 340)]
    rows += [(400, "http://example.org/a b\r\nX: 1", None), (401, "", ""), (402, "http://ü", "short"), (403, "x", "short")]
    rows += [(None, "http://example.org", long), (500, "y", "ab\n" * 2_000_000), (600, "z", "a" * 999), (601, "z", "a" * 999)]
    write_archives(table(spark, rows), f"{scratch}/pages", records=16)
    found = read_archives(spark, f"{scratch}/pages").collect()
    html = {i: (x or "").encode() for i, _, x in rows}
    assert len(found) == len(rows) and not any(x.problem for x in found)
    assert {number(x.record_id) for x in found} == set(html)
    for x in found:
        page, own = number(x.record_id), html[number(x.record_id)]
        assert (x.payload_bytes, x.payload_digest) == (len(own), hashlib.sha1(own).hexdigest())
        revisit = own == long.encode() and page != 339
        assert (x.record_type, number(x.refers_to)) == (("revisit", 339) if revisit else ("response", None))
        assert x.payload == (None if revisit else own)
    assert {x.target_uri for x in found if number(x.record_id) == 400} == {"http://example.org/a%20b%0D%0AX:%201"}
    files = [x for x in os.listdir(f"{scratch}/pages") if x.startswith("part-")]
    assert len(files) >= len(rows) / 16


def test_few_or_no_pages(spark, scratch):
    write_archives(table(spark, []), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").collect() == []
    write_archives(table(spark, [(1, "u", "a"), (1, "u", "a")]), f"{scratch}/few")
    assert [x.payload for x in read_archives(spark, f"{scratch}/few").collect()] == [b"a", b"a"]


@pytest.mark.parametrize("packed", [True, False])
def test_archives_with_a_dictionary_and_damage(spark, scratch, packed):
    """Made-up archive as other writers make them, with faulty records and a cut-off end."""
    page = b"<html>" + b"word " * 300
    texts = [b"%d <li>%d</li>" % (i, i * i) * 20 for i in range(500)]
    dictionary = zstandard.train_dictionary(4096, texts)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress
    data = zstandard.ZstdCompressor().compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    good = record_bytes(1, "http://example.org", page, hashlib.sha1(page).hexdigest(), None, "2030-01-01T00:00:00Z")
    faulty = [
        good.replace(b"WARC/1.1", b"HTTP/1.1"),
        good.replace(b"WARC-Date", b"Date"),
        good[:-4],
        good.replace(b"word word", b"word wore", 1),
        good.replace(b"WARC-Type: response", b"WARC-Type response"),
    ]
    records = b"".join(map(frame, [good, *faulty, good]))
    os.makedirs(f"{scratch}/archives")
    with open(f"{scratch}/archives/made-up.warc.zst", "wb") as file:
        file.write(DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data + records + frame(good)[:-9])
    found = sorted(read_archives(spark, f"{scratch}/archives").collect(), key=lambda x: x.position)
    assert [x.problem for x in found] == [
        None, "no WARC version", "no warc-date", "wrong content-length", "wrong payload digest",
        "header line without a colon", None, "frame cut off",
    ]
    assert found[0].payload == found[6].payload == page
