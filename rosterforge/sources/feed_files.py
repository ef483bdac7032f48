"""Load the feed configuration from a folder of YAML files, the format used for version control.

A file with a `source_vendor` defines that vendor's feed. Any other file holds rules shared across vendors:
`date_formats` by vendor, `fallback_fields` by column, and relationship codes by vendor, either under
`relationship_mappings` or at the top level. Shared rules override feed-level settings.
"""

from pathlib import Path
from typing import Any

from rosterforge.config import SPLIT_DOB_FIELDS, FeedConfig, FeedSpec
from rosterforge.errors import ConfigError

Document = dict[str, Any]


def config_from_yaml(folder: str) -> FeedConfig:
    """Build the feed configuration from all `.yaml` and `.yml` files in a local folder."""
    documents = [_load_yaml(path) for path in _list_feed_files(folder)]
    date_formats, fallbacks, shared_codes = {}, {}, {}
    for rules in (
        dict(document) for document in documents if "source_vendor" not in document
    ):
        date_formats |= rules.pop("date_formats", None) or {}
        fallbacks |= rules.pop("fallback_fields", None) or {}
        shared_codes |= rules.pop("relationship_mappings", None) or {}
        shared_codes |= rules

    config = FeedConfig()
    for document in (document for document in documents if "source_vendor" in document):
        vendor = document["source_vendor"]
        if config.feed(vendor):
            raise ConfigError(f"{vendor} is configured twice in {folder}")
        vendor_codes = {
            **(document.get("relationship_codes") or {}),
            **(shared_codes.get(vendor) or {}),
        }
        config = config.with_feed(
            _parse_feed_spec(document, date_formats.get(vendor)), vendor_codes
        )
    if not config.feeds:
        raise ConfigError(f"No feed is configured in {folder}")
    return config.with_fallbacks(
        {column: _as_tuple(fields) for column, fields in fallbacks.items()}
    )


def _list_feed_files(folder: str) -> list[Path]:
    return sorted(
        path for path in Path(folder).glob("*") if path.suffix in (".yaml", ".yml")
    )


def _load_yaml(path: Path) -> Document:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError("Reading feed files needs PyYAML") from error
    # BaseLoader keeps every scalar as a string, so the code `01` or a field named `no` is not type-coerced.
    return yaml.load(path.read_text(encoding="utf-8"), Loader=yaml.BaseLoader) or {}


def _as_tuple(value: str | list[str] | None) -> tuple[str, ...]:
    if not value:
        return ()
    return (value,) if isinstance(value, str) else tuple(value)


def _parse_feed_spec(document: Document, shared_dob_format: str | None) -> FeedSpec:
    vendor = document["source_vendor"]
    missing = [key for key in ("plan_type", "provider") if not document.get(key)]
    if missing:
        raise ConfigError(f"The feed of {vendor} lacks {' and '.join(missing)}")
    mapping = document.get("column_mapping") or {}
    columns = {column: field for field, column in mapping.items()}
    if len(columns) < len(mapping):
        raise ConfigError(f"The feed of {vendor} maps two fields onto one column")
    if (has_header := document.get("has_header", "true").lower()) not in (
        "true",
        "false",
    ):
        raise ConfigError(f"The feed of {vendor} must set has_header to true or false")
    dob_parts = document.get("dob_fields")
    return FeedSpec(
        source_vendor=vendor,
        plan_type=document["plan_type"],
        provider=document["provider"],
        file_format=document.get("file_format"),
        delimiter=document.get("delimiter"),
        sheet_name=document.get("sheet_name"),
        dob_format=shared_dob_format
        or document.get("dob_format")
        or ("%Y-%m-%d" if dob_parts else None),
        columns=columns,
        internal_fields=_as_tuple(document.get("internal_fields")),
        dob_fields=(
            (dob_parts["year"], dob_parts["month"], dob_parts["day"])
            if dob_parts
            else SPLIT_DOB_FIELDS
        ),
        source_file=document.get("source_file"),
        has_header=has_header == "true",
    )
