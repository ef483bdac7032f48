"""Helpers for building column expressions."""

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterforge.schemas import VENDOR

Setting = TypeVar("Setting", bound=Hashable)


def nested_literal(value: object, data_type: str) -> Column:
    """Build an array or map literal of any depth. Spark constant-folds it during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def vendor_value(values: Mapping[str, object], data_type: str = "string") -> Column:
    """Look up the value configured for the row's vendor, or null if there is none."""
    return nested_literal(values, f"map<string,{data_type}>")[F.col(VENDOR)]


def vendor_case(
    settings: Mapping[str, Setting],
    build_expr: Callable[[Setting], Column],
    data_type: str,
) -> Column:
    """Return `build_expr(setting)` for the row's vendor, or null. Equal settings share a CASE branch."""
    vendors_by_setting = defaultdict(list)
    for vendor, setting in settings.items():
        vendors_by_setting[setting].append(vendor)
    case_expr = F.when(F.lit(False), F.lit(None).cast(data_type))
    for setting, vendors in vendors_by_setting.items():
        case_expr = case_expr.when(F.col(VENDOR).isin(vendors), build_expr(setting))
    return case_expr


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda in `func` reads it per element.

    Projecting the value as a column is not enough: Spark inlines columns referenced by only one expression.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(name: str) -> Column:
    """Sum a count column, keeping its name. Return 0 if there are no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage to two decimal places, using integer arithmetic for exact half-up rounding."""
    return (
        F.call_function("div", numerator * 20_000 + denominator, denominator * 2) / 100
    )
