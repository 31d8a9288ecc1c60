"""Line parsers on small made-up lines, including malformed ones."""

import pytest

from eventlens.sources.access_log import parse_access_log
from eventlens.sources.lines import parse_lines


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, line string")


def test_access_log_accepts_and_rejects(spark):
    texts = ["10.0.0.1 - - 02/06/2025:00:03:38 +0000 GET /a?q=x\r",
             "10.0.0.1 7 - 02/06/2025:00:03:38 +0000 GET /b extra fields",
             "10.0.0.1 - - 31/02/2025:00:03:38 +0000 GET /c",      # impossible date
             "10.0.0.1 - - 2025-06-02T00:03:38 +0000 GET /d",      # wrong format
             "10.0.0.1  - - 02/06/2025:00:03:38 +0000 GET /e",     # doubled space shifts fields
             "10.0.0.1 - - 02/06/2025:00:03:38 +0000 GET"]          # truncated
    rows = {r["seq"]: r for r in parse_access_log(lines(spark, texts)).collect()}
    assert rows[0]["url"] == "/a?q=x\r" and not rows[0]["rejected"] and rows[0]["line"] is None
    assert rows[1]["url"] == "/b" and rows[1]["user_id"] == "7"
    assert all(rows[i]["rejected"] and rows[i]["ts"] is None and rows[i]["line"] == texts[i] for i in (2, 3, 4, 5))


def test_access_log_fail_mode(spark):
    with pytest.raises(Exception):
        parse_access_log(lines(spark, ["bad line"]), on_error="fail").collect()


def test_delimited_lines(spark):
    texts = ["7,42,3,pv,1748822400", "7,42,3,,1748822400", "7,42,3,pv", "x7,42,3,pv,1", "7,42, 3,pv,1",
             "7,42,99999999999,pv,1", "-7,42,3,pv,1"]
    rows = {r["seq"]: r for r in parse_lines(lines(spark, texts), "behavior").collect()}
    assert not rows[0]["rejected"] and rows[0]["behavior"] == "pv" and rows[0]["category_id"] == 3
    assert not rows[1]["rejected"] and rows[1]["behavior"] is None
    assert all(rows[i]["rejected"] and rows[i]["user_id"] is None for i in (2, 3, 4, 5))
    assert rows[6]["user_id"] == -7


def test_delimited_lines_fail_mode(spark):
    with pytest.raises(Exception):
        parse_lines(lines(spark, ["1,2"]), "receipt", on_error="fail").collect()


def test_numbered_lines_round_trip(spark, tmp_path):
    from eventlens.sources.lines import read_numbered_lines
    # made-up order event lines, one malformed
    texts = ["1,create,,1748822400", "1,pay,t1,1748822460", "oops", "2,create,,1748822500"]
    path = tmp_path / "orders.txt"
    path.write_text("\n".join(texts) + "\n")
    numbered = read_numbered_lines(spark, str(path)).orderBy("seq").collect()
    assert [(r["seq"], r["line"]) for r in numbered] == list(enumerate(texts))
    parsed = {r["seq"]: r for r in parse_lines(read_numbered_lines(spark, str(path)), "order").collect()}
    assert parsed[2]["rejected"] and parsed[2]["line"] == "oops"
    assert parsed[1]["tx_id"] == "t1" and parsed[0]["tx_id"] is None
