"""Validate a parsed JSON document against a declared schema.

A cast alone is not enough, because Spark would coerce `"1"` and `1.5` to the integer 1. Instead, the
document is cast once to a struct with VARIANT leaves, and the JSON type of each leaf is then checked.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthfeed.functions.json_text import (
    is_null_or_missing_sql,
    is_number_sql,
    is_string_sql,
)
from hearthfeed.functions.sql import array_sql, let_sql, full_match_sql, text_sql
from hearthfeed.schema.fields import (
    Field,
    Kind,
    FieldPath,
    Schema,
    places,
    get_scalar_paths,
    to_struct_ddl,
)

NO_ERRORS_SQL = "cast(array() AS array<struct<path: string, problem: string>>)"

# String formats: UUIDs, calendar dates and RFC 3339 timestamps.
_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"T{_HOUR_MINUTE}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE})"


def shape_faults(shape: Schema, document: str, every_entry: bool = False) -> Column:
    """Return the schema validation errors for the VARIANT column `document` as `array<struct<path, problem>>`.

    `problem` is 'missing' for a required field that is absent or null, and 'invalid' for a value of
    the wrong type or format. Children of a failed field are not reported, and unknown fields are ignored.
    Validation of each array stops at its first invalid element unless `every_entry` is set.
    """
    return F.expr(schema_errors_sql(shape, document, every_entry))


def schema_errors_sql(shape: Schema, document: str, every_entry: bool = False) -> str:
    """Return `shape_faults` as a SQL string, for use inside a lambda."""
    variant_struct = f"try_cast({document} AS {to_struct_ddl(shape, dict.fromkeys(Kind, 'variant'))})"
    validator = _RecordValidator(shape, document, every_entry)
    return let_sql(validator.name, variant_struct, validator.faults())


@dataclass(frozen=True)
class _RecordValidator:
    """Generates validation SQL for one object: the root document, or an array element nested `depth` levels deep.

    The object is available in two forms: the raw VARIANT `sent`, and the struct of VARIANT leaves bound to `name`.
    """

    shape: Schema
    sent: str
    every_entry: bool
    path: str = "'$'"
    depth: int = 0

    @property
    def name(self) -> str:
        return f"record{self.depth}"

    def faults(self) -> str:
        array_paths = [
            field_path
            for field_path in places(self.shape)
            if field_path.field.kind is Kind.ARRAY
        ]
        error_arrays = [
            self._report("missing", self._missing_paths()),
            self._report("invalid", self._invalid_paths()),
            *map(self._entry_faults, array_paths),
        ]
        non_object_error = (
            f"array(named_struct('path', {self.path}, 'problem', 'invalid'))"
        )
        return f"if({self.name} IS NULL, {non_object_error}, concat({', '.join(error_arrays)}))"

    def _report(self, error_type: str, paths: str) -> str:
        error = f"named_struct('path', concat({self.path}, step), 'problem', '{error_type}')"
        return f"transform(filter({paths}, step -> step IS NOT NULL), step -> {error})"

    def _missing_paths(self) -> str:
        return array_sql(
            f"if({field_path.parent_sql(self.name)} IS NOT NULL AND {self._is_absent(field_path)}, {_path_segment_sql(field_path)}, NULL)"
            for field_path in places(self.shape)
            if field_path.field.required
        )

    def _invalid_paths(self) -> str:
        # Fields with the same predicate share one lambda, which keeps the expression small.
        paths_by_predicate = defaultdict(list)
        for field_path in get_scalar_paths(self.shape):
            paths_by_predicate[is_valid_scalar_sql(field_path.field, "leaf")].append(
                field_path
            )
        invalid_scalars = [
            f"zip_with({array_sql(field_path.sql(self.name) for field_path in group)}, {array_sql(map(_path_segment_sql, group))}, "
            f"(leaf, step) -> if(leaf IS NULL OR {predicate} OR is_variant_null(leaf), NULL, step))"
            for predicate, group in paths_by_predicate.items()
        ]
        invalid_containers = array_sql(
            f"if({field_path.sql(self.name)} IS NULL AND NOT {self._is_absent(field_path)}, {_path_segment_sql(field_path)}, NULL)"
            for field_path in places(self.shape)
            if not field_path.field.is_scalar
        )
        return f"concat({', '.join([invalid_containers, *invalid_scalars])})"

    def _is_absent(self, place: FieldPath) -> str:
        value = place.sql(self.name)
        if place.field.is_scalar:
            return is_null_or_missing_sql(value)
        # The cast returns null for both missing and mistyped containers; the raw VARIANT distinguishes them.
        return f"({value} IS NULL AND {self._as_sent(place, 'string')} IS NULL)"

    def _as_sent(self, place: FieldPath, ddl: str) -> str:
        return (
            f"try_variant_get({self.sent}, '$' || {_path_segment_sql(place)}, '{ddl}')"
        )

    def _entry_faults(self, place: FieldPath) -> str:
        entries = place.sql(self.name)
        raw_entries = f"sent{self.depth}"
        index = f"index{self.depth}"
        path = f"concat({self.path}, {_path_segment_sql(place)}, '[', cast({index} AS string), ']')"
        validator = _RecordValidator(
            place.field.members,
            f"{raw_entries}[{index}]",
            self.every_entry,
            path,
            self.depth + 1,
        )
        if self.every_entry:
            errors = f"flatten(transform({entries}, ({validator.name}, {index}) -> {validator.faults()}))"
        else:
            acc = f"found{self.depth}"
            entry_errors = let_sql(
                validator.name, f"{entries}[{index}]", validator.faults()
            )
            merge = f"({acc}, {index}) -> if(size({acc}) > 0, {acc}, {entry_errors})"
            errors = (
                f"aggregate(sequence(0, size({entries}) - 1), {NO_ERRORS_SQL}, {merge})"
            )
        if not all(field.is_scalar for field in validator.shape):
            errors = let_sql(
                raw_entries, self._as_sent(place, "array<variant>"), errors
            )
        return f"if(size({entries}) > 0, {errors}, {NO_ERRORS_SQL})"


def _path_segment_sql(place: FieldPath) -> str:
    return text_sql("." + ".".join(place.path))


def is_valid_scalar_sql(field: Field, value: str) -> str:
    """Check whether the non-null VARIANT `value` matches the type and format of a scalar field."""
    if field.kind is Kind.BOOL:
        return f"(schema_of_variant({value}) = 'BOOLEAN')"
    if field.kind in (Kind.REAL, Kind.NUMBER):
        return is_number_sql(value)
    if field.kind is Kind.INT:
        number = f"try_cast({value} AS double)"
        return f"(schema_of_variant({value}) = 'BIGINT' OR ({is_number_sql(value)} AND rint({number}) = {number}))"
    text = f"try_cast({value} AS string)"
    conditions = [is_string_sql(value)]
    if field.kind is Kind.UUID:
        conditions.append(full_match_sql(text, _UUID))
    elif field.kind in (Kind.DATE, Kind.TIME):
        # The regex validates the format, and the cast rejects nonexistent calendar dates.
        pattern = text_sql(
            rf"\A({_DATE}){_TIME_OF_DAY if field.kind is Kind.TIME else ''}\z"
        )
        conditions.append(
            f"try_cast(regexp_extract({text}, {pattern}, 1) AS date) IS NOT NULL"
        )
    if field.pattern:
        conditions.append(full_match_sql(text, field.pattern))
    return f"({' AND '.join(conditions)})"
