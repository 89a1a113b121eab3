"""Restate stored profiles after a correction to the station dimension.

The cost scales with the size of the correction rather than the tables. The two dimensions are
diffed first, and only subscribers seen at the affected stations are recomputed, in a single pass
over their events.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from cellwake.functions.numbers import null_to_zero
from cellwake.operators.skew import prefilter_by_keys
from cellwake.operators.timeline import LastNonNull
from cellwake.plans.mobility.calendar import STUDY_CALENDAR, Calendar
from cellwake.plans.mobility.events import (
    SUBSCRIBER_KEY,
    detect_hot_subscribers,
    filter_valid_events,
)
from cellwake.plans.mobility.places import (
    forward_fill_categories,
    forward_fill_weights,
    with_direct_category,
)
from cellwake.plans.mobility.profile import (
    PROFILE_SCHEMA,
    SIGNATURE_FEATURES,
    aggregate_profiles,
)
from cellwake.plans.stations.corrections import VisitorIndex, find_affected_visits
from cellwake.plans.stations.lookup import category_or_unknown
from cellwake.sources.bucketed import BucketedTable, as_dataframe
from cellwake.sources.files import Files
from cellwake.sources.incremental import rewrite_table
from cellwake.sources.schemas import BIGINT, TEXT, columns
from cellwake.sources.targets import FolderTable, Target
from cellwake.sources.versions import VersionedTable
from cellwake.workspace import materialize

_SIGNATURE_SCHEMA = columns(**dict.fromkeys(SIGNATURE_FEATURES, BIGINT))
CHANGE_SCHEMA = columns(
    mdn=TEXT, old=_SIGNATURE_SCHEMA, new=_SIGNATURE_SCHEMA, recategorised_events=BIGINT
)


class Restatement:
    """Apply one correction to the place signatures in ``target``.

    Move times do not depend on categories and are left unchanged.

    The ``progress`` directory must be unique to this restatement. All recomputed subscribers are
    staged there before any profile is modified, so a rerun resumes an interrupted run and is a
    no-op after a completed one. A ``VersionedTable`` gets an upsert of the changed profiles; any
    other table requires a full rewrite.
    """

    def __init__(self, target: Target, progress: str):
        self.target = target
        self.progress = progress
        self.changes = FolderTable(target.spark, f"{progress}/changes", CHANGE_SCHEMA)

    def run(
        self,
        signals: DataFrame | BucketedTable,
        stations: DataFrame,
        corrected: DataFrame,
        categories: DataFrame,
        calendar: Calendar = STUDY_CALENDAR,
        index: VisitorIndex | None = None,
    ) -> None:
        """Update the stored profiles' signatures using the ``corrected`` station dimension.

        With an ``index`` and ``signals`` bucketed by subscriber, only the affected subscribers'
        events are read.
        """
        fs = Files(self.target.spark)
        recorded_marker = f"{self.progress}/recorded"
        finished_marker = f"{self.progress}/finished"
        if not fs.exists(recorded_marker):
            affected_events = _get_affected_subscriber_events(
                signals, stations, corrected, index
            )
            new_signatures = _recompute_signatures(
                affected_events, stations, corrected, categories, calendar
            )
            old_signatures = self.target.read().select(
                "mdn", struct(*SIGNATURE_FEATURES).alias("old")
            )
            self.changes.replace(old_signatures.join(new_signatures, "mdn"))
            fs.write_text(recorded_marker, "")
        if not fs.exists(finished_marker):
            self._update(
                self.changes.read().where("old != new").select("mdn", "new").distinct()
            )
            fs.write_text(finished_marker, "")

    def read(self) -> DataFrame:
        """Return the stored profiles with their previous signatures and change details."""
        old_signatures = coalesce("old", struct(*SIGNATURE_FEATURES))
        profiles_with_changes = self.target.read().join(
            self.changes.read(), "mdn", "left"
        )
        return profiles_with_changes.select(
            *PROFILE_SCHEMA.names,
            *(old_signatures[name].alias(f"old_{name}") for name in SIGNATURE_FEATURES),
            null_to_zero("recategorised_events").alias("recategorised_events"),
            expr("if(old != new, 'updated', 'unchanged') AS change_kind"),
        )

    def _update(self, updates: DataFrame) -> None:
        def apply_updates(profiles: DataFrame, how: str = "left") -> DataFrame:
            updated_columns = {
                name: expr(f"if(new IS NULL, {name}, new.{name})")
                for name in SIGNATURE_FEATURES
            }
            return (
                profiles.join(updates, "mdn", how)
                .withColumns(updated_columns)
                .drop("new")
            )

        if updates.isEmpty():
            return
        if isinstance(self.target, VersionedTable):
            self.target.upsert(
                apply_updates(self.target.read(), "inner"),
                SUBSCRIBER_KEY,
                self.progress,
            )
        else:
            rewrite_table(self.target, self.progress, apply_updates)


def _get_affected_subscriber_events(
    signals: DataFrame | BucketedTable,
    stations: DataFrame,
    corrected: DataFrame,
    index: VisitorIndex | None,
) -> DataFrame:
    """Return all events of subscribers seen at locations that differ between the two dimensions."""
    affected_visits = find_affected_visits(
        as_dataframe(signals), stations, corrected, index
    )
    affected_subscribers = materialize(affected_visits.select("mdn").distinct())
    if isinstance(signals, BucketedTable):
        return signals.rows_of(affected_subscribers)
    return prefilter_by_keys(signals, affected_subscribers, SUBSCRIBER_KEY)


def _recompute_signatures(
    signals: DataFrame,
    stations: DataFrame,
    corrected: DataFrame,
    categories: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute ``new`` signatures per subscriber and count events whose forward-filled category changed."""
    events = with_direct_category(
        filter_valid_events(signals, "base_station", "sector"), stations, "own_old"
    )
    category_changed = category_or_unknown("carried_old") != col("bs_cat_seq")
    categorised_timeline = (
        forward_fill_categories(events, corrected, detect_hot_subscribers(signals))
        .running(carried_old=LastNonNull(col("own_old")))
        .with_columns(
            recategorised_events=when(category_changed, col("copies")).otherwise(0)
        )
    )
    profiles = forward_fill_weights(categorised_timeline, categories).per_key(
        lambda df: aggregate_profiles(
            df, SUBSCRIBER_KEY, calendar, ["recategorised_events"]
        )
    )
    signatures = struct(*SIGNATURE_FEATURES).alias("new")
    return profiles.select("mdn", signatures, "recategorised_events")
