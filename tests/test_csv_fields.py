"""Splitting CSV lines: hand-picked lines and generated ones against
Python's csv module."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.functions import csv_fields


def split_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", csv_fields("t").alias("f")).collect()
    return [r.f for r in sorted(got, key=lambda r: r.i)]


def test_hand_picked_lines(spark):
    cases = {
        "1,Ada,2021-11-07T02:48:42Z,1,1": ["1", "Ada", "2021-11-07T02:48:42Z", "1", "1"],
        '2,"O\'Neil, ""Sam""",x,2,2': ["2", 'O\'Neil, "Sam"', "x", "2", "2"],
        "3, ,t,1,002": ["3", " ", "t", "1", "002"],
        '6,"",junk,9,9': ["6", "", "junk", "9", "9"],
        ",Bo": ["", "Bo"],
        "a,": ["a", ""],
        ",": ["", ""],
        "a,,b": ["a", "", "b"],
        " ": [" "],
        '""""': ['"'],
        "  spaced  ,x": ["  spaced  ", "x"],
        '"a,b",c': ["a,b", "c"],
    }
    assert split_all(spark, list(cases)) == list(cases.values())


def test_long_quoted_field(spark):
    name = ("x" * 5000) + '""' + ("y, " * 3000)
    line = f'1,"{name}",z'
    assert split_all(spark, [line]) == [["1", name.replace('""', '"'), "z"]]


fields = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x00"), max_size=12)


def python_line(row):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(row)
    return out.getvalue()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(fields, min_size=1, max_size=6), min_size=1, max_size=60))
def test_generated_lines_match_python_csv(spark, rows):
    texts = [python_line(r) for r in rows]
    expected = [next(csv.reader([t])) if t else [""] for t in texts]
    assert split_all(spark, texts) == expected
