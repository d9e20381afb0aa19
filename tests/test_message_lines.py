from geotide.sources.message_lines import malformed_audit, parse_lines

HEADER = "﻿id,timestamp,postalCode,lon,lat,tweet,user_id,application,source\r"


def test_reasons_and_values(spark):
    # Made-up export lines covering each rejection reason.
    lines = [
        ("f.csv", 1, HEADER),
        ("f.csv", 2, '1,1450000000,10001,-73.9,40.7,"say ""hi"", ok",7,App,"<a href=""x"">A</a>"\r'),
        ("f.csv", 3, '2,1450000000,,-73.9,40.7,"open quote,7,App,src'),
        ("f.csv", 4, "3,1450000000,,-73.9,40.7,too,few"),
        ("f.csv", 5, "4,,,-73.9,40.7,text,7,App,src"),
        ("f.csv", 6, "7.2e+17,1450000000,,-73.9,40.7,text,7,App,src"),
        ("f.csv", 7, "5,1450000000,,-73.9,abc,text,7,App,src"),
        ("f.csv", 8, ""),
        ("f.csv", 9, ",1450000000,,+73.9,-40.7,text,,,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in parse_lines(df).collect()}
    assert set(parsed) == {2, 3, 4, 5, 6, 7, 9}
    assert parsed[2].reason is None and parsed[2].tweet == 'say "hi", ok' and parsed[2].source == '<a href="x">A</a>'
    assert parsed[3].reason == "open_quote"
    assert parsed[4].reason == "field_count" and parsed[4].field_count == 7
    assert parsed[5].reason == "missing_value"
    assert parsed[6].reason == "bad_number"
    assert parsed[7].reason == "bad_number"
    assert parsed[9].reason is None and parsed[9].id is None and parsed[9].application is None
    audit = {r.line_no: r for r in malformed_audit(df).collect()}
    assert set(audit) == {3, 4, 5, 6, 7}
    assert audit[3].previous_line.startswith("1,1450000000") and not audit[3].previous_line.endswith("\r")


def test_values_at_the_edge_of_the_rules(spark):
    # Made-up export lines: quoted empty ids, control characters, and very many quotes in one text.
    many = '""x, ' * 50000
    lines = [("f.csv", i, line) for i, line in enumerate([
        HEADER, '"",1450000000,,-73.9,40.7,text,"",App,src', '1,1450000000,,-73.9,"40.7\r",text,7,App,src', "2,1450000000,,-73.9,40.7,a\x00b,7,App,src",
        f'3,1450000000,,-73.9,40.7,"{many}",7,App,src', '"4\n",1450000000,,-73.9,40.7,text,7,App,src'], 1)]
    parsed = {r.line_no: r for r in parse_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).collect()}
    assert (parsed[2].reason, parsed[2].id, parsed[2].user_id) == (None, None, None)
    assert parsed[3].reason == "bad_number" == parsed[6].reason
    assert (parsed[4].reason, parsed[4].tweet) == (None, "a\x00b")
    assert (parsed[5].reason, parsed[5].tweet) == (None, many.replace('""', '"'))
