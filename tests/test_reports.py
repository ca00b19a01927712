"""Reports against their DuckDB statements, and the fan-out arithmetic on built rows."""

import datetime as dt
import os

import pytest

from chronolake.plans import reports as R
from oracle import assert_same, duck

ORACLE_REPORTS = [
    "top_account_growth_per_year",
    "active_follows_by_year",
    "cumulative_followers",
    "follows_monthly_growth",
    "advertiser_quarterly_spend",
    "post_popularity_score",
    "user_top_hashtags",
    "hashtag_monthly_usage",
]


@pytest.mark.parametrize("name", ORACLE_REPORTS)
def test_report_matches_statement(spark, sf001, name):
    df = getattr(R, name)(spark, sf001)
    assert_same(df, duck(sf001), getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["top_account_growth_per_year", "post_popularity_score", "user_top_hashtags"])
def test_report_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(R, name)(spark, odd)
    assert_same(df, duck(odd), getattr(R, name.upper() + "_SQL"))


T = dt.datetime(2026, 3, 1, 2)


def _tables(spark, tmp_root):
    """Made-up tables: one post with 2 likes, 3 comments and 4 tags; one without children."""
    posts = spark.createDataFrame(
        [(10, "t", 1, "public", 20200101, None, "en", None, False, T), (11, "u", 1, "n/d", 20200102, None, "pl", None, False, T)],
        "post_id bigint, post_text string, author_id bigint, visibility string, created_at_time int, "
        "reply_to_post_time int, language_code string, advertisement_id bigint, is_deleted boolean, extracted_at timestamp",
    )
    reactions = spark.createDataFrame(
        [(1, 20200101, 5, 10, "like", T), (2, 20200101, 6, 10, "like", T), (2, 20200101, 6, 10, "like", T)],
        "reaction_id bigint, reacted_at_time int, account_id bigint, post_id bigint, reaction_type string, extracted_at timestamp",
    )
    comments = spark.createDataFrame(
        [(c, 5, 10, 20200101, "x", "visible", False, T) for c in (1, 2, 3)],
        "comment_id bigint, author_account_id bigint, post_id bigint, created_at_time int, comment_text string, "
        "status string, is_image boolean, extracted_at timestamp",
    )
    links = spark.createDataFrame([(10, h, T) for h in (1, 2, 3, 4)], "post_id bigint, hashtag_id bigint, extracted_at timestamp")
    cal = spark.createDataFrame([(20200101, dt.date(2020, 1, 1), 2020, 1, 1, 1, 1, 1)],
                                "time_id int, date date, year int, month int, day int, quarter int, week_number int, half_year int")
    for name, df in [("posts", posts), ("reactions", reactions), ("post_comments", comments), ("post_hashtag", links), ("calendar", cal)]:
        df.write.parquet(f"{tmp_root}/{name}.parquet")
    return tmp_root


def test_popularity_true_and_fan_out_counts(spark, tmp_root):
    folder = _tables(spark, tmp_root)
    true = {(r.post_id, r.reaction_type): (r.num_reacts, r.num_comments, r.num_hashtags, r.visibility, r.year)
            for r in R.post_popularity_score(spark, folder).collect()}
    assert true == {(10, "like"): (2, 3, 4, "public", 2020), (11, None): (0, 0, 0, None, None)}
    fan = {(r.post_id, r.reaction_type): (r.num_reacts, r.num_comments, r.num_hashtags)
           for r in R.post_popularity_fan_out(spark, folder).collect()}
    assert fan == {(10, "like"): (24, 24, 24), (11, None): (0, 0, 0)}


def test_reaction_mix_shares_sum_to_one(spark, sf001):
    mix = R.reaction_type_mix(spark, sf001)
    sums = mix.groupBy("year", "month").agg({"share": "sum"}).collect()
    assert sums and all(abs(r[2] - 1.0) < 1e-9 for r in sums)
    pop = R.post_popularity_score(spark, sf001).where("year IS NOT NULL")
    total_pop = pop.agg({"num_reacts": "sum"}).collect()[0][0]
    assert mix.agg({"reactions": "sum"}).collect()[0][0] == total_pop


def test_follow_churn_counts_closed_active_edges(spark, tmp_root):
    t1, t2, t3 = (dt.datetime(2026, m, 1, 2) for m in (1, 2, 3))
    rows = [
        (1, 9, 20200101, "active", "search", t1), (1, 9, 20200101, "active", "search", t2),  # unfollowed at t3
        (2, 9, 20200101, "active", "search", t1), (2, 9, 20200101, "blocked", "search", t2),  # status change at t2
        (3, 9, 20200101, "pending", "search", t1),  # not active: no churn
        (4, 8, 20200101, "active", "search", t1), (4, 8, 20200101, "active", "search", t2),
        (4, 8, 20200101, "active", "search", t3),
    ]
    spark.createDataFrame(rows, "follower_account_id bigint, followed_account_id bigint, followed_at_time_id int, "
                                "status string, source string, extracted_at timestamp").write.parquet(
        f"{tmp_root}/follows.parquet")
    got = sorted(tuple(r) for r in R.follow_churn_by_month(spark, tmp_root).collect())
    assert got == [(9, 2026, 2, 1), (9, 2026, 3, 1)]


def test_report_tables_are_written_with_declared_types(spark, sf0001):
    from chronolake.plans import reports

    for name in ("top_account_growth_per_year", "advertiser_quarterly_spend", "post_popularity_score", "user_top_hashtags"):
        df = getattr(reports, name)(spark, sf0001)
        (folder,) = {os.path.dirname(path) for path in df.inputFiles()}
        assert folder.endswith(f"/{name}")
        table = spark.read.parquet(folder)
        assert table.dtypes == df.dtypes
        assert ", ".join(f"{c} {t}" for c, t in table.dtypes) == reports.REPORT_SCHEMAS[name]
        assert table.count() > 0
