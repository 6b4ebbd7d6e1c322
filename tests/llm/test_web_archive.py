"""Archives hold every page once, whatever way the rows came, and read back as written."""

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm.web_archive import open_folder, read_archives, write_archives
from panelkit.session import scratch_path

SCHEMA = "page_id bigint, url string, html string, shard string, digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: null, empty, short, long and repeated ones, odd urls, and columns named like internal ones."""
    rng = np.random.default_rng(4)
    page = lambda n: "<p>" + " ".join(map(str, rng.integers(0, 999, n))) + "</p>é🙂\r\n\r\n"
    rows = [(i, f"http://example.com/{i}?a=b%20c", page(int(rng.integers(1, 900))), "x", None) for i in range(200)]
    shared, short = page(2000), "<p>short</p>"
    rows += [(1000 + i, None if i % 2 else "bad url\r\nX: 1 é", shared if i % 3 else short, None, "x") for i in range(60)]
    rows += [(2000, "u", None, None, None), (2001, "u", "", None, None), (2002, "u", page(300_000), None, None)]
    return rows + [rows[5], (1001, "again", shared, None, None), (None, "u", shared, None, None), (None, "u", shared, None, None),
                   (3000, "u", page(1500), None, None), (-5, "u", shared, None, None)] + 2 * [(4000, "v", rows[9][2] * 9, None, None)]


def expected(rows):
    same = {}
    for key, _, html, *_ in rows:
        if key is not None and len((html or "").encode()) >= 1000:
            same[html] = max(same.get(html, key), key)
    out, full = [], set()
    for key, _, html, *_ in rows:
        data = (html or "").encode()
        first = key is None or html not in same or same[html] == key and key not in full
        if html in same and first:
            full.add(key)
        out.append((key, len(data), hashlib.sha1(data).hexdigest(), "response" if first else "revisit", None if first else same[html]))
    return sorted(out, key=str)


def test_pages_read_back(spark, rows):
    folders = []
    for parts in (1, 5):  # the same bytes, however the rows are dealt
        folders.append(scratch_path(spark, "test-archive"))
        docs = spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(parts)).repartition(parts)
        manifest = write_archives(docs, folders[-1], shard_bytes=300_000, file_bytes=50_000).orderBy("name").toPandas()
        assert len(manifest) > 5 and manifest["records"].sum() == len(rows)
        found = read_archives(spark, folders[-1])
        got = found.select("key", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, got), key=str) == expected(rows)
        texts = {(r.key, r.payload.decode()) for r in found.where("record_type = 'response'").collect()}
        assert texts <= {(r[0], r[2] or "") for r in rows}
    system, path = open_folder(folders[0])
    _, other = open_folder(folders[1])
    assert not [f for f in os.listdir(path) if f.startswith("unfinished")]
    for name in manifest["name"]:
        first, second = (open(os.path.join(p, name), "rb").read() for p in (path, other))
        assert first == second and gzip.decompress(first).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    with pytest.raises(ValueError):
        write_archives(docs, folders[0])


def test_empty_table(spark):
    folder = scratch_path(spark, "test-archive")
    assert write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert read_archives(spark, folder).count() == 0
