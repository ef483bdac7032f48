"""Job configuration: vendor feed specs, eligibility policy and run metadata."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from rosterforge.errors import ConfigError
from rosterforge.schemas import MAPPED_COLUMNS

DELIMITED_FORMATS = ("csv", "txt")
FILE_FORMATS = (*DELIMITED_FORMATS, "jsonl", "xlsx")
SPLIT_DOB_FIELDS = ("dob_year", "dob_month", "dob_day")

_RUN_TIME_FORMAT = "%Y%m%dT%H%M%SZ"


@dataclass(frozen=True)
class FeedSpec:
    """Specification of a single vendor feed.

    `columns` maps each raw-table column to a source field, using dot notation for nested JSON fields.
    `dob_fields` names the year, month and day fields of a JSON feed with split birth dates.
    `source_file` is the vendor's file name in the input folder, or a glob pattern with `*` and `?`.
    If `has_header` is false, a delimited file has no header row and its fields are named `1`, `2` and so on.
    """

    source_vendor: str
    plan_type: str
    provider: str
    file_format: str | None = None
    delimiter: str | None = None
    sheet_name: str | None = None
    dob_format: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    internal_fields: tuple[str, ...] = ()
    dob_fields: tuple[str, str, str] = SPLIT_DOB_FIELDS
    source_file: str | None = None
    has_header: bool = True

    @property
    def is_json(self) -> bool:
        """Whether records are JSON objects. All other formats are tabular."""
        return self.file_format == "jsonl"

    @property
    def separator(self) -> str:
        """The field delimiter, which is configurable only for `txt` feeds."""
        return (self.delimiter or "|") if self.file_format == "txt" else ","

    @property
    def used_fields(self) -> tuple[str, ...]:
        """The source fields that are mapped to raw-table columns."""
        return (*self.columns.values(), *(self.dob_fields if self.is_json else ()))


@dataclass(frozen=True)
class FeedConfig:
    """Feed specs and lowercase relationship codes for all vendors.

    `fallbacks` maps a raw-table column to the fields to try when it is null, and applies to all vendors.
    """

    feeds: tuple[FeedSpec, ...] = ()
    relationship_codes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    fallbacks: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def vendors(self, *file_formats: str) -> list[str]:
        """Return the vendors that use any of the given formats, or all vendors if no format is given."""
        return [
            f.source_vendor
            for f in self.feeds
            if not file_formats or f.file_format in file_formats
        ]

    def vendors_with_header_line(self) -> list[str]:
        """Return the vendors whose delimited files have a header row."""
        return [
            feed.source_vendor
            for feed in self.only(*DELIMITED_FORMATS).feeds
            if feed.has_header
        ]

    def feed(self, vendor: str) -> FeedSpec | None:
        """Return the vendor's feed spec, or None if it is not configured."""
        return next((feed for feed in self.feeds if feed.source_vendor == vendor), None)

    @property
    def dob_formats(self) -> dict[str, str]:
        """Birth date formats by vendor, omitting vendors without one."""
        return {
            feed.source_vendor: feed.dob_format
            for feed in self.feeds
            if feed.dob_format is not None
        }

    def only(self, *file_formats: str) -> FeedConfig:
        """Return a copy containing only the feeds in the given formats."""
        return replace(
            self,
            feeds=tuple(
                feed for feed in self.feeds if feed.file_format in file_formats
            ),
        )

    def without_feed(self, vendor: str) -> FeedConfig:
        """Return a copy without the given vendor's feed."""
        return replace(
            self,
            feeds=tuple(feed for feed in self.feeds if feed.source_vendor != vendor),
        )

    def with_feed(self, feed: FeedSpec, codes: Mapping[str, str]) -> FeedConfig:
        """Return a copy with the vendor's feed and relationship codes added or replaced."""
        _require_known_columns(feed.columns, f"The mapping of {feed.source_vendor}")
        other_feeds = self.without_feed(feed.source_vendor).feeds
        all_codes = {
            **self.relationship_codes,
            feed.source_vendor: _lowercase_keys(codes),
        }
        return replace(self, feeds=(*other_feeds, feed), relationship_codes=all_codes)

    def with_common_codes(self, codes: Mapping[str, str]) -> FeedConfig:
        """Return a copy with relationship codes added to every feed. Vendor-specific codes take precedence."""
        vendor_codes = self.relationship_codes
        merged_codes = {
            vendor: {**_lowercase_keys(codes), **vendor_codes.get(vendor, {})}
            for vendor in self.vendors()
        }
        return replace(self, relationship_codes={**vendor_codes, **merged_codes})

    def with_fallbacks(self, fallbacks: Mapping[str, tuple[str, ...]]) -> FeedConfig:
        """Return a copy with fallback fields to try when a column's mapped field is null."""
        _require_known_columns(fallbacks, "A fallback")
        return replace(self, fallbacks={**self.fallbacks, **fallbacks})


@dataclass(frozen=True)
class EligibilityPolicy:
    """Configurable parameters of the eligibility rules."""

    as_of: date = date(2025, 1, 1)
    min_age: int = 18
    # Lowercase status values shared by all vendors. Any other status is treated as unknown.
    active_words: tuple[str, ...] = ("y", "1", "true", "elig", "active")
    inactive_words: tuple[str, ...] = ("n", "0", "false", "inelig", "inactive", "term")


DEFAULT_POLICY = EligibilityPolicy()


@dataclass(frozen=True)
class Run:
    """A single load run. Generated ids start with a UTC timestamp, so they sort chronologically."""

    id: str
    started_at: datetime

    @classmethod
    def named(cls, run_id: str | None = None) -> Run:
        """Create a run with the given or a generated id. The start time comes from the id, defaulting to now."""
        now = datetime.now(UTC)
        run_id = run_id or f"{now:{_RUN_TIME_FORMAT}}_{secrets.token_hex(4)}"
        try:
            started_at = datetime.strptime(
                run_id.partition("_")[0], _RUN_TIME_FORMAT
            ).replace(tzinfo=UTC)
        except ValueError:
            started_at = now
        return cls(run_id, started_at)


def _lowercase_keys(codes: Mapping[str, str]) -> dict[str, str]:
    return {code.lower(): relationship for code, relationship in codes.items()}


def _require_known_columns(mapping: Mapping[str, object], error_prefix: str) -> None:
    unknown_columns = sorted(set(mapping) - set(MAPPED_COLUMNS))
    if unknown_columns:
        raise ConfigError(
            f"{error_prefix} names unknown columns: {', '.join(unknown_columns)}"
        )
