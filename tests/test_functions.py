from chronolake.functions import cleaning as C
from chronolake.functions.hashing import row_digest, row_hash


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trim_keeps_tabs(spark):
    out = one(spark, [("  a b  ",), ("\tx\t ",), (None,)], "s string", C.trim_spaces("s"))
    assert out == ["a b", "\tx\t", None]


def test_sentinel_is_exact(spark):
    out = one(spark, [("n/d",), ("N/D",), (" n/d",), ("",), (None,)], "s string", C.sentinel_to_null("s"))
    assert out == [None, "N/D", " n/d", "", None]


def test_fold_accents_capitals(spark):
    out = one(spark, [("íúÑÁÉÍÚÜ",), ("zażółć gęślą jaźń",)], "s string", C.fold_accents("s"))
    assert out == ["iuNAEIUU", "zazolc gesla jazn"]


def test_blank_non_digits(spark):
    out = one(spark, [("BA-0042-7F",), (None,)], "s string", C.blank_non_digits("s"))
    assert out == ["   0042 7 ", None]


def test_underscores(spark):
    assert one(spark, [("small_business_x",)], "s string", C.underscores_to_spaces("s")) == ["small business x"]


def test_age_buckets(spark):
    years = [(2026,), (2025,), (2024,), (2023,), (2022,), (2020,), (2019,), (2016,), (2015,), (None,), (2030,)]
    out = one(spark, years, "y int", C.age_category("y"))
    assert out == [
        "Recent", "Recent", "Short-term", "Short-term", "Mid-term", "Mid-term", "Long-term", "Long-term",
        "Unknown", "Unknown", "Unknown",
    ]


def test_year_month_guards_bad_months(spark):
    rows = [(2019, 3), (2019, 12), (2019, 13), (2019, 0), (None, 5), (2019, None)]
    out = one(spark, rows, "y int, m int", C.year_month("y", "m"))
    assert out == ["2019-03", "2019-12", None, None, None, None]


def test_text_flags_and_digits(spark):
    rows = [("true",), ("1",), ("false",), ("0",), ("yes",), (None,), ("1.0",)]
    assert one(spark, rows, "s string", C.text_flag("s")) == [1, 1, 0, 0, None, None, None]
    rows = [("123",), ("12a",), ("-5",), ("",), (None,), ("99999999999999999999",)]
    assert one(spark, rows, "s string", C.digits_to_bigint("s")) == [123, None, None, None, None, None]


def test_euro_price_is_unrounded_double(spark):
    out = one(spark, [(10.25,), (None,)], "p float", C.euro_price("p"))
    assert abs(out[0] - 9.225) < 1e-12 and out[1] is None


def test_flag_to_int(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(C.flag_to_int("b")).collect()] == [1, 0, None]
    assert [r[0] for r in df.select(C.flag_to_int("b", null_as=0)).collect()] == [1, 0, 0]


def test_row_hash_laws(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("", None),
        ("NULL", None),
        (None, None),
        ("a|", "b"),
        ("a", "|b"),
        ("V1:a", None),
        ("a", None),
    ]
    hashes = one(spark, rows, "x string, y string", row_hash(["x", "y"]))
    assert all(len(h) == 64 and h == h.lower() for h in hashes)
    assert hashes[0] == hashes[8]
    assert len(set(hashes[:8])) == 8


def test_row_hash_mixed_types(spark):
    df = spark.createDataFrame([(1, True, 2.5), (1, True, 2.5), (1, False, 2.5)], "a int, b boolean, c double")
    h = [r[0] for r in df.select(row_hash(["a", "b", "c"])).collect()]
    assert h[0] == h[1] != h[2]


def test_length_prefix_blocks_shift(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    h = [r[0] for r in df.select(row_hash(["x", "y"])).collect()]
    assert h[0] != h[1]


def test_plain_hash_confuses_shifted_nulls(spark):
    from chronolake.functions.hashing import plain_row_hash

    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    plain = [r[0] for r in df.select(plain_row_hash(["x", "y"])).collect()]
    safe = [r[0] for r in df.select(row_hash(["x", "y"])).collect()]
    assert plain[0] == plain[1] and safe[0] != safe[1]


def test_row_digest_tells_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("a", None)]
    assert len(set(one(spark, rows, "x string, y string", row_digest(["x", "y"])))) == 7
