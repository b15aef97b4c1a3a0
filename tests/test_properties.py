"""Properties: CSV tokenising round-trips, results do not depend on partitioning."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.text import csv_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xé1')), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=8))
def test_csv_fields_round_trip(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, fields in enumerate(rows):
        want = fields if lines[i] != "" else [""]
        assert got[i] == want, lines[i]


# Made-up feed lines for the test, with repeated ids across files and lines.
FEED = [(f"2026-03-0{d}/a_{k}.csv", n, f"{(n * 7 + d) % 13},2026-03-0{d} 10:00:0{n % 10},{'TQX'[n % 3]},S{n % 4},{n}.5")
        for d in (2, 3) for k in (0, 1) for n in range(1, 25)]
TICKETS = [(f"f_{k}.csv", n, f"{(n * 5 + k) % 11},2026-04-01,1,E{n % 3},2026-04-20,T,C,1,1.00,{n}")
           for k in range(3) for n in range(1, 20)]


TEXT = st.text(alphabet=st.sampled_from(list("0123456789+-. \tx")), max_size=14)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strict_number_parsers_match_python(spark, texts):
    import re
    from decimal import ROUND_HALF_UP, Decimal

    from quarry.functions.text import strict_decimal, strict_integer

    def py_int(t):
        if not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", t):
            return None
        v = int(t.strip())
        return v if -(2 ** 63) <= v < 2 ** 63 else None

    def py_dec(t):
        if not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+(\.[0-9]+)?[ \t\n\r\f\v]*", t):
            return None
        v = Decimal(t.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return v if abs(v) < Decimal(10) ** 8 else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.n, r.d) for r in df.select("i", strict_integer("t").alias("n"),
                                              strict_decimal("t", 10, 2).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (py_int(t), py_dec(t)), repr(t)
