"""Results saved by earlier runs: printed tuples and keyed files read back, and files that don't match."""

import glob
import os
import tempfile

import pytest

from fuelcast.plans import news
from fuelcast.session import stage_path
from fuelcast.sources.keyed_files import read_keyed_text, require_same
from fuelcast.sources.sinks import write_keyed_text
from fuelcast.sources.tuple_lines import parse_headline_lines, unescape

FULL = "'7', 't', 'u', 'b', '12'"
GOOD = {
    r"""(u'7', u"caf\xe9's oil", None, u'b', u'12')""": (7, "café's oil", None, "b", 12),
    r""" ( '7' ,"a\\b\'c\"d\ne\rf\tg" , u'—\U0001f6e2', None,None )  """: (7, "a\\b'c\"d\ne\rf\tg", "—🛢", None, None),
    r"""('-3', '\q\x4\u12\U0011ffff\ud800', '🛢', '', '+5')""": (-3, "\\q\\x4\\u12\\U0011ffff\\ud800", "🛢", "", 5),
    "('8', 'None', u\"(a, 'b'), \", 'İ é ', '0')": (8, "None", "(a, 'b'), ", "İ é ", 0),
    f"('9', '{'ab ' * 50_000}', '{chr(92)}u2014', 'b', '1')": (9, "ab " * 50_000, "—", "b", 1),
}
# Made-up broken lines with the reason each is rejected for.
BAD = {
    "": "empty", "  ": "empty", f"({FULL}": "no_tuple", f"({FULL},)": "no_tuple", f"({FULL}) x": "no_tuple",
    "('7', 't', 'u', 'b')": "value_count", f"({FULL}, None)": "value_count", "('7' 't', 'u', 'b', '12')": "no_tuple",
    "(int('7'), 't', 'u', 'b', '12')": "no_tuple", "(7, 't', 'u', 'b', '12')": "no_tuple", "()": "no_tuple",
    "('7', 't', 'u', 'b\\', '12')": "no_tuple", "(None, 't', 'u', 'b', '12')": "bad_number",
    "('7', 't', 'u', 'b', '12.5')": "bad_number", "('x', 't', 'u', 'b', None)": "bad_number",
    "('7', 't', 'u', 'b', '99999999999999999999')": "bad_number", "(U'7', 't', 'u', 'b', '12')": "no_tuple",
}


def test_printed_tuples(spark):
    lines = [*GOOD, *BAD]
    frame = spark.createDataFrame([(1, i, x) for i, x in enumerate(lines)], "file_id bigint, line_no bigint, line string")
    rows = {r["line"]: r for r in parse_headline_lines(frame).collect()}
    for line, want in GOOD.items():
        r = rows[line]
        assert (r["id"], r["title"], r["url"], r["category"], r["ts_ms"], r["reason"]) == (*want, None)
    assert {line: rows[line]["reason"] for line in BAD} == BAD


def test_escapes_match_the_language_they_come_from():
    for code in [*range(32, 0x250), 0x2014, 0xFFFD, 0x1F6E2]:
        assert unescape(ascii(chr(code))[1:-1]) == chr(code)


def test_import_keeps_every_line_once(spark, sf_mid):
    kept = news.saved_headline_import(spark, sf_mid)
    out = stage_path(spark, "saved_headline_import", sf_mid)
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() > 0
    assert kept.count() + rejected.count() == spark.read.parquet(f"{sf_mid}/stage_lines.parquet").count()


def test_keyed_files_are_read_back_and_checked(spark):
    rows = spark.createDataFrame([(s, y, s + y / 7) for s in (1, 2) for y in (2001, 2002)], "station_id long, year int, avg double")
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/out"
    write_keyed_text(rows, path, "station_id", "year", "avg")
    # One file per station, in order of the year.
    (name,) = glob.glob(f"{path}/station_id=2/*.csv")
    with open(name) as f:
        assert f.read() == f"2001\t{2 + 2001 / 7}\n2002\t{2 + 2002 / 7}\n"

    def check():
        saved = read_keyed_text(spark, path, "station_id", "year", "avg")
        require_same(saved, rows, ["station_id", "year"], "avg")
        return {tuple(r)[:3] for r in saved.collect()}

    assert check() == {tuple(r) for r in rows.collect()}

    def broken(text: str, problem: str):
        os.remove(name)
        for sum_file in glob.glob(f"{path}/station_id=2/.*.crc"):
            os.remove(sum_file)
        with open(name, "w") as f:
            f.write(text)
        with pytest.raises(ValueError, match=problem):
            check()

    good = f"2001\t{2 + 2001 / 7}\n"
    broken(good, "missing station_id=2, year=2002")
    broken(good + good + f"2002\t{2 + 2002 / 7}\n", "repeated station_id=2, year=2001")
    broken(good + "2002\t5.0\n", "different station_id=2, year=2002: saved 5.0")
    broken(good + f"2002\t{2 + 2002 / 7}\n2003\t1.0\n", "surplus station_id=2, year=2003")
    broken(good + f"2002\t{2 + 2002 / 7}\nabout 3\n", "unreadable station_id=2")
