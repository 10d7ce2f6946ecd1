"""Build, store and incrementally update user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picturemill.operators.colors import load_color_names
from picturemill.operators.favorites import (
    STATE_SCHEMA,
    get_checkbox_events,
    get_latest_states,
    select_favorites,
    filter_favorites,
)
from picturemill.operators.grouping import attach
from picturemill.operators.profiles import (
    PROFILE_SCHEMA,
    compare_profiles,
    build_profile_facets,
    user_profiles,
)
from picturemill.operators.records import to_records
from picturemill.scratch import run_concurrently, materialize
from picturemill.sources.folders import read_sidecars
from picturemill.sources.stored import DELETED_COLUMN, KeyedTable, store
from picturemill.sources.tables import read_table


def read_profile_facets(
    spark: SparkSession, sidecars: str, color_names: str
) -> DataFrame:
    color_lookup = load_color_names(read_table(spark, color_names, "color_names"))
    return build_profile_facets(
        to_records(read_sidecars(spark, sidecars)), color_lookup
    )


def build_profiles(
    spark: SparkSession, selections: str, sidecars: str, color_names: str, output: str
) -> DataFrame:
    """Write the preferences of all users to ``output/profiles``."""
    favorites = select_favorites(read_table(spark, selections, "selections"))
    return store(
        user_profiles(favorites, read_profile_facets(spark, sidecars, color_names)),
        f"{output}/profiles",
    )


class ProfileStore:
    """Stores profiles with their underlying checkbox states, so a batch does not need to replay earlier selections."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._states = KeyedTable(
            spark, f"{location}/states", STATE_SCHEMA, ["user_id", "image_id"]
        )
        self._profiles = KeyedTable(
            spark, f"{location}/profiles", PROFILE_SCHEMA, ["user_id"]
        )

    def read(self) -> DataFrame:
        return self._profiles.read()

    def apply(self, selections: DataFrame, facets: DataFrame) -> DataFrame:
        """Recompute profiles for the users in ``selections``, and return all profiles with a ``change`` column."""
        batch_id = self._profiles.next_batch()
        events = get_checkbox_events(selections)
        users = events.select("user_id").distinct()
        previous_profiles = self._profiles.read()
        previous_states = attach(
            self._states.read(batch_id, near=users), users, ["user_id"], "left_semi"
        )
        states = materialize(get_latest_states(events.unionByName(previous_states)))
        stale_profiles = self._profiles.read(near=users).join(
            users, "user_id", "left_semi"
        )
        profile_diff = compare_profiles(
            stale_profiles, user_profiles(filter_favorites(states), facets)
        )
        # This batch's states take effect only after its profiles are committed.
        profile_diff, _ = run_concurrently(
            self._spark,
            lambda: materialize(profile_diff),
            lambda: self._states.merge(
                states.join(previous_states, "event_id", "left_anti"), batch_id
            ),
        )
        changes = profile_diff.filter("change != 'unchanged'").selectExpr(
            "*", f"change = 'deleted' AS {DELETED_COLUMN}"
        )
        self._profiles.merge(changes.drop("change"), batch_id)
        unaffected_profiles = previous_profiles.join(
            profile_diff, "user_id", "left_anti"
        )
        return profile_diff.unionByName(
            unaffected_profiles.selectExpr("*", "'unchanged' AS change")
        )


def refresh_profiles(
    spark: SparkSession, selections: str, sidecars: str, color_names: str, output: str
) -> DataFrame:
    """Apply a batch of selections to the profiles stored at ``output`` as inserts, updates and deletes."""
    selections_df = read_table(spark, selections, "selections")
    return ProfileStore(spark, output).apply(
        selections_df, read_profile_facets(spark, sidecars, color_names)
    )
