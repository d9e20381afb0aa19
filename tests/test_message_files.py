"""Folders of export files with line breaks inside texts, read in many small splits."""

import pytest

from geotide.plans.ingest import message_folder_ingest

HEADER = "id,timestamp,postalCode,lon,lat,tweet,user_id,application,source"


def plain_records(text):
    """Records of a file, character by character."""
    text, out, inside, start = text.removeprefix("﻿").replace("\r\n", "\n"), [], False, 0
    for i, c in enumerate(text):
        inside ^= c == '"'
        if c == "\n" and not inside:
            out.append(text[start:i])
            start = i + 1
    return [r for r in [*out, text[start:]][1:] if r.strip()]


def tweet_of(record):
    return record.split(",", 5)[5].rsplit(",", 3)[0][1:-1].replace('""', '"')


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n, v in zip(names, ("97", "1")):
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_line_breaks_at_split_edges(spark, tmp_path, small_splits):
    # Made-up messages whose quoted texts hold line breaks, commas and quotes.
    texts = [f"text {i}" + "\n" * (i % 4) + 'said ""x, y""' * (i % 3) + "\r\nend" * (i % 5 == 0) for i in range(60)]
    rows = [f'{i},1450000000,,-73.9,40.7,"{t}",7,App,src' for i, t in enumerate(texts)]
    files = {"a/b c/one+1.csv": "﻿" + "\r\n".join([HEADER, *rows[:40]]) + "\r\n", "two.csv": "\n".join([HEADER, "", *rows[40:], " ", "x,y"]) + "\n",
             "a/open.csv": f'{HEADER}\n{rows[1]}\n5,1450000000,,-73.9,40.7,"never closed,7,App,src\n{rows[4]}\n', "only.csv": HEADER + "\n", "none.csv": ""}
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    got = message_folder_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    want = [(name, int(r.split(",")[0]), tweet_of(r)) for name, text in files.items() for r in plain_records(text)
            if r.count('"') % 2 == 0 and r != "x,y"]
    assert sorted((r.file_name, r.id, r.tweet) for r in got) == sorted(want) and len(want) == 61
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r.file_name, r.reason) for r in rejected) == [("a/open.csv", "open_quote"), ("two.csv", "field_count")]
    assert len({r.split for r in spark.read.parquet(str(tmp_path / "out" / "_lines")).filter("file_name = 'two.csv'").select("split").collect()}) > 5
