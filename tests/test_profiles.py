"""Mergeable column profiles against plain counts of the same rows."""

from bisect import bisect_left, bisect_right
from statistics import median

from pyspark.sql import functions as F

from qualcube.operators.profiles import column_profiles, profile_history
from qualcube.plans import profiles
from qualcube.plans.inputs import landed_requests

SCHEMA = "month int, name string, amount double"


def profiled(df):
    return column_profiles(df, F.col("month"), {"name": F.col("name"), "amount": F.col("amount").cast("string")}, {"amount": F.col("amount")})


def test_merged_profiles_match_plain_counts(spark):
    rows = [(m, None if i % 4 == 0 else f"n{i * m % 900}", None if i % 5 == 0 else float(i * 7919 % 1000 + 300 * (m == 3))) for m in (1, 2, 3) for i in range(2000)]
    rows += [(4, None, None), (None, "x", 1.0)]
    # Every month comes in two deliveries.
    parts = [profiled(spark.createDataFrame(rows[k::2], SCHEMA)) for k in (0, 1)]
    got = {(r.period, r.column_name): r for r in profile_history(parts[0].union(parts[1])).collect()}
    assert len(got) == 10
    order = [None, 1, 2, 3, 4]  # null periods come first
    for k, m in enumerate(order):
        for c, name in ((1, "name"), (2, "amount")):
            r = got[m, name]
            own, past = [x for x in rows if x[0] == m], [x for x in rows if x[0] in order[:k + 1]]
            for end, part in (("", own), ("_to_date", past)):
                values = [x[c] for x in part if x[c] is not None]
                assert r[f"n_rows{end}"] == len(part) and abs(r[f"missing_rate{end}"] - 1 + len(values) / len(part)) < 1e-9
                assert abs(r[f"n_distinct{end}"] - len(set(values))) <= 0.05 * len(set(values))
                if name == "amount" and values:
                    ranked = sorted(values)
                    assert bisect_left(ranked, r[f"median{end}"]) / len(ranked) - 0.02 <= 0.5 <= bisect_right(ranked, r[f"median{end}"]) / len(ranked) + 0.02
                else:
                    assert r[f"median{end}"] is None
            earlier = [x[c] for x in rows if x[0] in order[:k] and x[c] is not None]
            if name == "amount" and earlier and m != 4:
                expected = sum(x <= median(x[c] for x in own if x[c] is not None) for x in earlier) / len(earlier)
                assert abs(r.median_rank - expected) < 0.04
            else:
                assert r.median_rank is None


def test_no_rows(spark):
    assert profile_history(profiled(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_new_delivery_only_adds_its_own_profile(spark, small, tmp_path):
    landed = landed_requests(spark, small)
    late = F.crc32("source_file") % 3 == 0
    root = str(tmp_path / "profiles")
    profiles.record_profiles(landed.where(~late), root, "first")
    profiles.record_profiles(landed, root, "second")
    profiles.record_profiles(landed.where(late), root, "second")  # replaces the mistaken profile
    exact = ("arrival_month", "column_name", "n_rows", "missing_rate", "n_rows_to_date", "missing_rate_to_date")
    whole = profiles.landed_profile_history(spark, small)
    assert sorted(map(tuple, profiles.history_of(spark, root).select(*exact).collect())) == sorted(map(tuple, whole.select(*exact).collect()))
    last = whole.where("column_name = 'request_id'").orderBy(F.desc("arrival_month")).first()
    assert last.n_rows_to_date == landed.count()
