"""Hand-built edge cases for the per-row rules: JSON path walks, day headers, cell texts, the rate grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourbook.operators import billing, registry, timesheets


def test_json_paths_defaults_and_kept_values(spark):
    # Made-up registry replies covering each rule of the path walk.
    docs = spark.createDataFrame(
        [
            (1, '{"a": {"b": [{"c": "x"}, {"c": 0}]}}'),
            (2, '{"a": {"b": [{"c": ""}, {"c": null}]}}'),
            (3, '{"a": {"b": {"0": {"c": "object, not array"}}}}'),
            (4, '{"a": {"b": [{"c": {"d": [1, true]}}]}}'),
            (5, "not json"),
            (6, '{"a": {"b": []}}'),
        ],
        "doc_id bigint, body string",
    )
    paths = {"first": "a/b/0/c", "second": "a/b/1/c", "negative": "a/b/-1/c"}
    got = {r.doc_id: r for r in registry.extract_json_paths(docs, paths, {"negative": "none"}).collect()}
    assert (got[1].first, got[1].second) == ("x", "0")
    assert (got[2].first, got[2].second) == ("", None)
    assert (got[3].first, got[3].second) == (None, None)
    assert got[4].first == '{"d":[1,true]}'
    assert (got[5].first, got[6].first) == (None, None)
    assert all(r.negative == "none" for r in got.values())


def test_day_headers_and_cell_texts(spark):
    rows = spark.createDataFrame(
        [
            ("2025-03-03", "2"), ("2025-03-04 00:00:00", " 1.5 "), ("3/5/2025", "1,5"), ("Jeudi", "abs"),
            ("2025-3-7", ""), (None, "   "), ("12/31/2025", "-1"), ("2025-02-30", "2h"),
        ],
        "h string, c string",
    )
    got = rows.select(
        timesheets.parse_day_header(F.col("h")).alias("d"),
        timesheets.cell_number(F.col("c")).alias("n"),
        timesheets.is_text(F.col("c")).alias("t"),
    ).collect()
    assert [r.d for r in got] == [
        dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5), None, None, None, dt.date(2025, 12, 31), None,
    ]
    assert [r.n for r in got] == [2.0, 1.5, None, None, None, None, -1.0, None]
    assert [r.t for r in got] == [False, False, True, True, False, False, False, True]


def test_wide_rate_grid_matches_long_form(spark):
    # Made-up rates: a repeated (person, day) pair, a null rate, a person without rates.
    staff = spark.createDataFrame(
        [(1, "M1", "Durand", "Ana", "Audit"), (2, "M2", "Bon", "Luc", "Tenue"), (3, "M3", "Abel", "Eve", "Tenue")],
        "staff_id bigint, staff_code string, last_name string, first_name string, department string",
    )
    rates = spark.createDataFrame(
        [
            (1, 1, 60.0, dt.date(2024, 1, 1)), (2, 1, 65.0, dt.date(2024, 1, 1)),
            (3, 1, 70.0, dt.date(2025, 1, 1)), (4, 2, None, dt.date(2025, 1, 1)),
        ],
        "rate_id bigint, staff_id bigint, rate double, rate_date date",
    ).withColumn("rate", F.col("rate").cast("decimal(12,4)"))
    wide = billing.rate_history_matrix(rates, staff, [dt.date(2024, 1, 1), dt.date(2025, 1, 1)]).collect()
    assert [r.staff_id for r in wide] == [2, 1]
    by_id = {r.staff_id: r.asDict() for r in wide}
    assert float(by_id[1]["2024-01-01"]) == 65.0 and float(by_id[1]["2025-01-01"]) == 70.0
    assert by_id[2]["2024-01-01"] is None and by_id[2]["2025-01-01"] is None


def test_numbers_keep_their_value_as_json_text(spark):
    body = '{"a": 1.0, "b": 1000.50, "c": 1e3, "d": 0, "e": "1000.50", "f": true}'
    docs = spark.createDataFrame([(1, body)], "doc_id long, body string")
    found = registry.extract_json_paths(docs, {c: c for c in "abcdef"}).first()
    assert [found[c] for c in "abcdef"] == ["1.0", "1000.5", "1000.0", "0", "1000.50", "true"]
