import pytest

from picturemill.jobs.profiles import ProfileStore, read_profile_facets
from picturemill.plans import users
from picturemill.plans.inputs import Inputs
from tests.support.awkward import make_edge_case_tables
from tests.support.stops import stopped_at
from tests.support.tables import (
    assert_same_rows,
    make_timestamp,
    collect_rows,
    get_sql_rows,
    write_tables,
)

MARCH = make_timestamp(60)


@pytest.fixture(scope="module")
def tables():
    tables = make_edge_case_tables()
    select_then_deselect = [
        (10_001, make_timestamp(1), 777, "img9.png", True),
        (10_002, MARCH, 777, "img9.png", False),
    ]
    return tables | {"selections": tables["selections"] + select_then_deselect}


def test_refresh_reports_change_type_per_profile(spark, tables, tmp_path):
    initial_tables = tables | {
        "selections": [row for row in tables["selections"] if row[1] < MARCH]
    }
    data_dir = write_tables(tmp_path / "all", **tables)
    before = {
        row[0]: row[1:]
        for row in get_sql_rows(
            write_tables(tmp_path / "earlier", **initial_tables), "user_profiles"
        )
    }
    after = {row[0]: row[1:] for row in get_sql_rows(data_dir, "user_profiles")}

    def get_change_type(user):
        if user in before and user in after:
            return "unchanged" if before[user] == after[user] else "updated"
        return "inserted" if user in after else "deleted"

    expected = [
        (user, get_change_type(user), *after.get(user, [None] * 9))
        for user in before.keys() | after.keys()
    ]
    assert {row[1] for row in expected} == {
        "inserted",
        "updated",
        "unchanged",
        "deleted",
    }
    assert_same_rows(
        collect_rows(users.refresh_user_profiles(spark, data_dir)), expected
    )


def test_profile_store_handles_late_replayed_and_interrupted_batches(
    spark, tables, tmp_path
):
    inputs = Inputs(spark, write_tables(tmp_path / "data", **tables))
    selections_df = inputs.table("selections")
    facets = read_profile_facets(spark, *inputs.paths("sidecar_files", "color_names"))
    store = ProfileStore(spark, str(tmp_path / "store"))
    store.apply(selections_df.filter("month(submitted_at) != 2"), facets)
    before = collect_rows(store.read())
    late_df = selections_df.filter("month(submitted_at) = 2")
    with stopped_at(
        "picturemill.sources.stored.KeyedTable.merge",
        lambda table, *_: table.keys == ["user_id"],
    ):
        store.apply(late_df, facets)
    assert_same_rows(collect_rows(store.read()), before)
    store.apply(late_df, facets)
    assert {row.change for row in store.apply(late_df, facets).collect()} == {
        "unchanged"
    }
    assert_same_rows(
        collect_rows(store.read()), get_sql_rows(inputs.data_dir, "user_profiles")
    )
