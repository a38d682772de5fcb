"""Test sketches against exact counts, and jobs with no SQL equivalent against brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter
from hashlib import blake2b

import pytest
from pyspark.sql.functions import col, expr, when

from feedloom.reports import identity, look_alikes, sketches, sketches_sql
from feedloom.reports.chat import surrogate_keys
from feedloom.session import write_scratch
from feedloom.sources.feeds import Feeds
from feedloom.windows import TimeWindow
from tests.comparing import run_duckdb, collect_sorted
from tests.made_up import april, make_delivery


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(query, feed_dir):
    """Run a DuckDB query and return each row's last column, keyed by its other columns."""
    rows = [tuple(row.values()) for row in run_duckdb(query, feed_dir).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def assert_close_counts(estimates_df, feed_dir):
    expected = query_exact_values(sketches_sql.EXACT_SENDERS, feed_dir)
    actual = {row[:-1]: row[-1] for row in collect_sorted(estimates_df)}
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


def test_distinct_senders(spark, feed_dir):
    assert_close_counts(sketches.approx_distinct_senders(spark, feed_dir), feed_dir)


def test_merges_sketches_from_overlapping_runs(spark, sample_dir, warehouse):
    for window in (TimeWindow(end=april(20)), TimeWindow(start=april(10))):
        sender_sketches = sketches.track_senders(
            Feeds(spark, sample_dir, window), warehouse
        )
    assert_close_counts(sender_sketches.estimates(), sample_dir)


def test_arrival_delays(spark, feed_dir):
    expected = query_exact_values(sketches_sql.SORTED_DELAYS, feed_dir)
    branch_stats = collect_sorted(sketches.approx_arrival_delay(spark, feed_dir))
    assert len(branch_stats) == len(expected)
    for branch, count, *estimates, max_delay in branch_stats:
        delays = expected[(branch,)]
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_hot_keys(spark, feed_dir):
    expected = query_exact_values(sketches_sql.ROWS_PER_KEY, feed_dir)
    row_count = sum(count for (kind, _), count in expected.items() if kind == "page")
    actual = collect_sorted(sketches.approx_hot_keys(spark, feed_dir))
    assert {row[:2] for row in actual} >= {
        key for key, n in expected.items() if n >= 0.01 * row_count
    }
    for kind, key, estimate, total in actual:
        assert total == row_count and expected[kind, key] >= 0.005 * row_count
        assert abs(estimate - expected[kind, key]) <= 0.005 * row_count


def test_hot_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(500_000, numPartitions=7)
    hot_keys_df = sketches.find_hot_keys(
        df, 0.0075, kind=expr(key_expr), absent=expr("string(NULL)")
    )
    ((_, key, estimate, total),) = collect_sorted(hot_keys_df)
    assert (key, total) == ("hot", 500_000) and abs(estimate - 5000) <= 500


def test_surrogate_keys_count_collisions(spark, odd_dir):
    keys = collect_sorted(surrogate_keys(spark, odd_dir, digits=2))
    ids = run_duckdb("SELECT DISTINCT message_id FROM chat_messages", odd_dir)[
        0
    ].to_pylist()
    short_keys = {
        i: int(blake2b(i.encode(), digest_size=8).hexdigest(), 16) % 100 for i in ids
    }
    key_counts = Counter(short_keys.values())
    assert keys == [
        (
            i,
            blake2b(i.encode(), digest_size=16).hexdigest(),
            str(short_key),
            key_counts[short_key],
        )
        for i, short_key in sorted(short_keys.items())
    ]


def test_fuzzy_match_excludes_linked_and_conflicting_records(spark, feeds_of):
    # Synthetic customer data.
    people = {
        "a": ("Đỗ Thị Lệ", "1990-01-02", ["0910000001"]),
        "b": ("lệ do thi 🌸", "1990-01-02", None),
        "linked": ("Đỗ Thị Lệ", "1990-01-02", ["+84910000001"]),
        "typo": ("Đỗ Thị Lợ", "01/02/1990", None),
        "namesake": ("Đỗ Thị Lệ", "1971-05-06", []),
        "nameless": ("🌸", "1990-01-02", None),
        "unknown": (None, None, [None]),
    }
    columns = ("customer_name", "birthday", "phone_numbers")
    rows = [
        make_delivery(seq, april(1), page_customer_id=key, lives_in="Bến Mây")
        | dict(zip(columns, values))
        for seq, (key, values) in enumerate(people.items())
    ]
    pairs_df = look_alikes.customer_fuzzy_match(
        spark, feeds_of(chat_customers=rows).folder
    )
    assert collect_sorted(
        pairs_df.where("score > 0.5"), "record_id", "matched_record_id", "name"
    ) == [
        ("b", "a", "same"),
        ("linked", "b", "same"),
        *(("typo", matched_id, "typo") for matched_id in ("a", "b", "linked")),
    ]
    assert pairs_df.count() == 5
    assert look_alikes.customer_fuzzy_match(spark, feeds_of().folder).isEmpty()


def test_matches_each_form_to_most_similar_customer(spark, feeds_of):
    # Synthetic customer data.
    shared_fields = {"customer_name": "Trần Văn An", "birthday": "1990-01-02"}
    customers = [
        make_delivery(
            seq, april(1), page_customer_id=town, lives_in=town, **shared_fields
        )
        for seq, town in enumerate(["Bến Mây", "Gò Sao"])
    ]
    forms = [
        make_delivery(
            1,
            april(2),
            form_id="1",
            full_name="an tran",
            birthday="1990",
            place="go sao",
        ),
        make_delivery(
            2, april(2), form_id="2", full_name="Someone Else", birthday="02/01/1990"
        ),
    ]
    folder = feeds_of(chat_customers=customers, walkin_forms=forms).folder
    matches_df = look_alikes.walkin_customer_match(spark, folder)
    assert collect_sorted(matches_df, "form_id", "matched_record_id") == [
        ("1", "Gò Sao"),
        ("2", None),
    ]


def test_fuzzy_match_returns_all_pairs_for_common_name(spark, feeds_of):
    # Synthetic customer data.
    names = ["Trần Văn An"] * 9 + ["Tran Van Am", "an tran van", "Xran Van An"]
    rows = [
        make_delivery(
            n,
            april(1),
            page_customer_id=f"{n:02}",
            customer_name=name,
            lives_in="Gò Sao",
        )
        | {"birthday": [None, "1990", "1990-01-02"][n % 3]}
        for n, name in enumerate(names)
    ]
    pairs_df = look_alikes.customer_fuzzy_match(
        spark, feeds_of(chat_customers=rows).folder
    )
    expected = [(f"{a:02}", f"{b:02}") for a in range(12) for b in range(a)]
    # The last two names have an edit distance above 2, both as written and with tokens sorted.
    assert collect_sorted(pairs_df, "record_id", "matched_record_id") == expected[:-1]


def test_form_matching_disambiguates_same_name_customers(spark, feeds_of):
    # Synthetic customers and phone numbers.
    shared_fields = {"customer_name": "Trần Văn An", "lives_in": "Gò Sao"}
    customers = [
        make_delivery(n, april(1), page_customer_id=f"{n:02}", **shared_fields)
        | {"phone_numbers": [f"09100000{n:02}"]}
        for n in range(12)
    ]
    form_fields = {"full_name": "tran van an", "place": "go sao"}
    forms = [
        make_delivery(1, april(2), form_id="1", phone="0910000003", **form_fields),
        make_delivery(
            2, april(2), form_id="2", phone="0910000005", full_name="an tran"
        ),
        make_delivery(3, april(2), form_id="3", **form_fields),
    ]
    folder = feeds_of(chat_customers=customers, walkin_forms=forms).folder
    matches_df = look_alikes.walkin_customer_match(spark, folder)
    actual = collect_sorted(matches_df, "form_id", "matched_record_id", "phone_agrees")
    assert actual == [("1", "03", True), ("2", "05", True), ("3", "00", False)]


@pytest.mark.parametrize("phone", [None, "0910000001"])
def test_form_matching_limits_candidate_pairs_for_common_name(
    spark, feeds_of, monkeypatch, phone
):
    # Synthetic customers with the same name and different ages; each form has a distinct typo.
    shared_fields = {
        "customer_name": "Trần Văn An",
        "lives_in": "Gò Sao",
        "phone_numbers": [phone],
    }
    customers = [
        make_delivery(
            n,
            april(1),
            page_customer_id=f"{n:02}",
            birthday=f"{1960 + n}-01-02",
            **shared_fields,
        )
        for n in range(20)
    ]
    forms = [
        make_delivery(
            n, april(2), form_id=typo, full_name=f"tran van a{typo}", place="go sao"
        )
        | {"phone": phone}
        for n, typo in enumerate("abcdefghijklmopqrstu")
    ]
    pair_counts, score_pairs = [], look_alikes._scored

    def count_and_score(pairs_df):
        materialized_df, count = write_scratch(pairs_df)
        pair_counts.append(count)
        return score_pairs(materialized_df)

    monkeypatch.setattr(look_alikes, "_scored", count_and_score)
    folder = feeds_of(chat_customers=customers, walkin_forms=forms).folder
    matches_df = look_alikes.walkin_customer_match(spark, folder)
    assert (
        collect_sorted(matches_df, "matched_record_id", "phone_agrees")
        == [("00", bool(phone))] * 20
    )
    assert sum(pair_counts) <= 2 * len(forms)


def test_selects_best_same_name_match_with_partial_birthday_and_location(
    spark, feeds_of
):
    # Synthetic customer data.
    profiles = {
        "a": ("1990-01-02", "Bến Mây"),
        "b": ("1990-01-02", None),
        "c": ("1990-02-01", "Gò Sao"),
        "d": ("1990-01-02", "Đồi Lam"),
        "e": ("1990", "Bến Mây"),
        "f": (None, "Gò Sao"),
    }
    cases = [
        ("tran van an", "1990-01-02", "doi lam", "d"),
        ("tran van an", "1990-01-02", "elsewhere", "b"),
        ("tran van an", "1990-02-01", None, "c"),
        ("tran van an", "1990-07-20", None, "e"),
        ("tran van an", "1971-05-06", "go sao", "f"),
        ("tran van an", "1971-05-06", "ben may", None),
        ("tran van minh an", "1990", "doi lam", "d"),
        ("tran an", None, "go sao", "c"),
        ("tran van an", None, None, None),
    ]
    customers = [
        make_delivery(n, april(1), page_customer_id=key, customer_name="Trần Văn An")
        | {"birthday": birthday, "lives_in": place}
        for n, (key, (birthday, place)) in enumerate(profiles.items())
    ]
    forms = [
        make_delivery(
            n, april(2), form_id=str(n), full_name=name, birthday=birthday, place=place
        )
        for n, (name, birthday, place, _) in enumerate(cases)
    ]
    folder = feeds_of(chat_customers=customers, walkin_forms=forms).folder
    actual = collect_sorted(
        look_alikes.walkin_customer_match(spark, folder), "form_id", "matched_record_id"
    )
    assert actual == [
        (str(n), expected_id) for n, (*_, expected_id) in enumerate(cases)
    ]


def test_fuzzy_match_recovers_identities_with_phones_held_out(spark, large_dir):
    observations_df = identity.extract_person_observations(Feeds(spark, large_dir))
    clusters_df = identity.build_identity_clusters(observations_df).where(
        "cluster_size > 1"
    )
    ground_truth = {row[:2]: row[2] for row in collect_sorted(clusters_df)}
    masked_df = observations_df.withColumn(
        "phones", when(col("source") != "spa", col("phones"))
    )
    pairs = collect_sorted(
        look_alikes.suggest_matches(masked_df).where("source = 'spa' AND score > 0.5")
    )
    is_correct = [
        ground_truth[p[:2]] == ground_truth[p[2:4]]
        for p in pairs
        if p[:2] in ground_truth and p[2:4] in ground_truth
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)
    assert sum(is_correct) >= 0.25 * sum(source == "spa" for source, _ in ground_truth)
