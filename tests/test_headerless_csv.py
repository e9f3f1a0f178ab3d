"""Headerless extracts with line breaks inside values."""

from repotrace.sources.csv_io import read_positional_csv


def test_line_breaks_stay_in_their_value(spark, tmp_path):
    (tmp_path / "x.csv").write_text('"two\nlines",1,NA\n"a ""b"", c",2, z \n')
    got = read_positional_csv(spark, str(tmp_path / "x.csv"), {1: "a", 3: "c", 2: "n"}, {"n": "long"})
    assert sorted(map(tuple, got.collect())) == [('a "b", c', " z ", 2), ("two\nlines", None, 1)]
