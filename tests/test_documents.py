"""Test document patching results and shuffle volume. All deliveries are synthetic."""

import pytest

from feedloom.operators import ordered
from feedloom.plans.crm_sql import PATCHED_PROPERTIES
from feedloom.plans.documents import track_crm_documents
from feedloom.sinks.keyed import KeyedTable
from tests.comparing import assert_matches_sql, shuffle_row_counts, collect_sorted
from tests.made_up import april, make_delivery

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_deal(seq, day, object_id, properties):
    return make_delivery(
        seq, april(day), object_type="deal", object_id=object_id, properties=properties
    )


def test_initial_load_avoids_shuffling_a_row_per_property(
    feeds_of, warehouse, monkeypatch
):
    shuffle_counts = []

    def record_shuffles(write_fn):
        def wrapper(*args):
            shuffle_counts.extend(shuffle_row_counts(args[-1]))
            return write_fn(*args)

        return wrapper

    monkeypatch.setattr(ordered, "materialize", record_shuffles(ordered.materialize))
    monkeypatch.setattr(
        KeyedTable, "upsert_distinct", record_shuffles(KeyedTable.upsert_distinct)
    )
    rows = [
        make_deal(n, 1, f"d{n}", dict.fromkeys("abcdefghij", "set"))
        for n in range(1000)
    ]
    documents = track_crm_documents(feeds_of(crm_objects=rows), warehouse)
    assert documents.read().count() == 10 * len(rows)
    assert 0 < sum(shuffle_counts) < 2.5 * len(rows)


def test_patches_large_documents_with_duplicates_across_slices(feeds_of, warehouse):
    def make_properties(n):
        if n % 10 < 2:
            return [None, {}][n % 10]
        return {"stage": [None, "", "won"][n // 7 % 3], f"rare{n % 50}": str(n // 300)}

    ids = [object_id for n in range(300) for object_id in ("large", None, f"d{n % 40}")]
    rows = [
        make_deal(n, n % 7 + 1, object_id, make_properties(n))
        for n, object_id in enumerate(ids)
    ]
    feeds = feeds_of(crm_objects=rows + rows[::2])
    documents = track_crm_documents(feeds, warehouse)
    assert assert_matches_sql(documents.read(), PATCHED_PROPERTIES, feeds.folder)


@pytest.mark.parametrize(
    "repeats",
    [
        [make_deal(1, 3, "a", {"stage": "lost"})],
        [make_deal(1, 3, "b", {"stage": "lost"})],
        [make_deal(1, 1, "a", {"stage": "new"})] * 500,
    ],
    ids=["in a later run", "for another document", "very often"],
)
def test_deduplication_keeps_earliest_delivery(feeds_of, warehouse, repeats):
    rows = [
        *repeats,
        make_deal(1, 1, "a", {"stage": "new"}),
        make_deal(2, 2, "a", {"stage": "won"}),
    ]
    documents = track_crm_documents(feeds_of(crm_objects=rows), warehouse)
    assert collect_sorted(documents.read()) == [
        ("deal", "a", "stage", "won", april(2), 2, 1)
    ]
