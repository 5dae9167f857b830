"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation and can be pushed
into scans."""

from reelstats.functions.demographics import (
    AGE_BAND_SPEC, AGE_GROUP_PICKER_LABELS, AGE_GROUP_SPEC, OCCUPATION_NAMES,
    STATE_NAMES, age_band, age_group, band_label, code_label, occupation_name,
    state_name,
)
from reelstats.functions.genres import genre_list
from reelstats.functions.lines import FEED_RULES, prepared_line, split_fields
from reelstats.functions.times import epoch_to_timestamp, event_seconds
from reelstats.functions.titles import (
    bare_title, first_character, is_well_formed_title, release_year,
)

__all__ = [
    "AGE_BAND_SPEC", "AGE_GROUP_PICKER_LABELS", "AGE_GROUP_SPEC", "FEED_RULES",
    "OCCUPATION_NAMES", "STATE_NAMES", "age_band", "age_group", "band_label",
    "bare_title", "code_label", "epoch_to_timestamp", "event_seconds", "first_character",
    "genre_list", "is_well_formed_title", "occupation_name", "prepared_line",
    "release_year", "split_fields", "state_name",
]
