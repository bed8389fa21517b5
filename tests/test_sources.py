"""Reading dump files: codecs by last suffix, line endings, bad bytes, hidden files.

Every file here is made up for the test, including the deliberately invalid bytes.
"""

import gzip
import os

import pytest

from pagetally.sources.dumpfiles import read_dump_lines


def values(df):
    return sorted(r.value for r in df.collect())


def test_gz_raw_is_plain_text(spark, scratch):
    path = os.path.join(scratch, "pagecounts-20130101-000000.gz.raw")
    with open(path, "w") as f:
        f.write("en A 1 2\nde B 3 4\n")
    assert values(read_dump_lines(spark, path)) == ["de B 3 4", "en A 1 2"]


def test_line_endings(spark, scratch):
    path = os.path.join(scratch, "endings")
    with open(path, "wb") as f:
        f.write(b"a 1\nb 2\r\nc 3\rd 4")
    assert values(read_dump_lines(spark, path)) == ["a 1", "b 2", "c 3", "d 4"]


def test_invalid_bytes_become_replacement_characters(spark, scratch):
    path = os.path.join(scratch, "bytes")
    with open(path, "wb") as f:
        f.write(b"en A\xff 1 2\nen A\xfe 1 2\n")
    got = values(read_dump_lines(spark, path))
    assert got == ["en A� 1 2", "en A� 1 2"]


def test_hidden_files_are_skipped_and_codecs_mix(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a"), "w") as f:
        f.write("plain 1 1 1\n")
    with gzip.open(os.path.join(folder, "b.gz"), "wt") as f:
        f.write("gz 1 1 1\n")
    import bz2

    with bz2.open(os.path.join(folder, "c.bz2"), "wt") as f:
        f.write("bz 1 1 1\n")
    for hidden in ("_tmp", ".crc"):
        with open(os.path.join(folder, hidden), "w") as f:
            f.write("hidden 1 1 1\n")
    got = read_dump_lines(spark, folder + "/*")
    assert values(got) == ["bz 1 1 1", "gz 1 1 1", "plain 1 1 1"]


def test_glob_matching_nothing_raises(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_dump_lines(spark, os.path.join(scratch, "none-*")).collect()
