"""Field types and validation rules for event contracts, implemented as Column expressions."""

from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from event_refinery.functions import instants
from event_refinery.functions.branches import first_match, let
from event_refinery.functions.json_fields import (
    INTEGER,
    OBJECT,
    PARSED_COLUMN,
    STRING,
    JsonField,
    Message,
)
from event_refinery.functions.periods import to_micros, micros_between
from event_refinery.functions.text import (
    JsonParts,
    is_white_space,
    concat_parts,
    json_string,
)
from event_refinery.functions.uuids import CANONICAL_UUID_PATTERN, normalize_uuid

# A failure condition and the reason code to report when it is true.
Violation = tuple[Column, str]


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


@dataclass(frozen=True, kw_only=True)
class Field(JsonField):
    """A required field. ``missing`` and ``mistyped`` are the reason codes for those violations."""

    expected: str = field(default=STRING, init=False)
    missing: str
    mistyped: str
    null_is_missing: bool = False

    def read(self, message: Message) -> dict[str, Column]:
        """Return this field's entries in the ``PARSED_COLUMN`` struct, which its other expressions depend on."""
        attributes = {"defect": self._defect(message), **self._aspects(message)}
        return {
            f"{self.path}:{attribute}": column
            for attribute, column in attributes.items()
        }

    @property
    def value(self) -> Column:
        """The typed, normalised value, or null if the field cannot be parsed as its type."""
        return self._was_read("value")

    @property
    def defect(self) -> Column:
        """The reason code for a structural error, such as a missing field or a type mismatch."""
        return self._was_read("defect")

    @property
    def canonical_json(self) -> JsonParts:
        """The JSON fragments that serialise a valid value in the event's canonical content."""
        return ['"', self.value, '"']

    def error(self) -> Column:
        """Return the reason code of the first rule this field violates, or null."""
        return coalesce(
            self.defect, *(when(*violation) for violation in self._violations())
        )

    def _was_read(self, attribute: str) -> Column:
        return col(f"{PARSED_COLUMN}.`{self.path}:{attribute}`")

    def _defect(self, message: Message) -> Column:
        is_missing = (
            message.any_text(self).isNull()
            if self.null_is_missing
            else message.lacks(self)
        )
        reason = when(is_missing, self.missing)
        return (
            reason
            if message.usual
            else reason.when(message.text(self).isNull(), self.mistyped)
        )

    def _aspects(self, message: Message) -> dict[str, Column]:
        return {"value": message.text(self)}

    def _violations(self) -> list[Violation]:
        return []


@dataclass(frozen=True, kw_only=True)
class Object(Field):
    """A nested object whose members are declared as separate fields."""

    expected: str = field(default=OBJECT, init=False)

    def _aspects(self, message: Message) -> dict[str, Column]:
        return {}


@dataclass(frozen=True, kw_only=True)
class Text(Field):
    """Free text with at least one non-whitespace character, preserved verbatim."""

    blank: str

    @property
    def canonical_json(self) -> JsonParts:
        return [self._was_read("json")]

    def _aspects(self, message: Message) -> dict[str, Column]:
        text = message.text(self)
        return {
            "value": text,
            "json": (
                concat_parts(['"', text, '"']) if message.usual else json_string(text)
            ),
        }

    def _violations(self) -> list[Violation]:
        return [(is_white_space(self.value), self.blank)]


@dataclass(frozen=True, kw_only=True)
class Choice(Field):
    """A string enum, matched exactly. The allowed values must not need JSON escaping."""

    allowed: tuple[str, ...]
    unsupported: str

    def _violations(self) -> list[Violation]:
        return [(~self.value.isin(*self.allowed), self.unsupported)]


@dataclass(frozen=True, kw_only=True)
class Uuid(Field):
    """A UUID in any accepted format."""

    malformed: str

    @property
    def usual_text(self) -> str:
        return CANONICAL_UUID_PATTERN

    def _aspects(self, message: Message) -> dict[str, Column]:
        text = message.text(self)
        return {"value": text if message.usual else let(text, normalize_uuid)}

    def _violations(self) -> list[Violation]:
        return [(self.value.isNull(), self.malformed)]


@dataclass(frozen=True, kw_only=True)
class Integer(Field):
    """A JSON integer. ``ranges`` holds inclusive ``(min, max, reason code)`` constraints, checked in order."""

    expected: str = field(default=INTEGER, init=False)
    ranges: tuple[tuple[int, int, str], ...]
    sql_type: str = "bigint"

    @property
    def canonical_json(self) -> JsonParts:
        return [self.value.cast("string")]

    def _aspects(self, message: Message) -> dict[str, Column]:
        return {"value": message.text(self).try_cast(self.sql_type)}

    def _violations(self) -> list[Violation]:
        return [
            (_is_not_true(self.value.between(low, high)), reason)
            for low, high, reason in self.ranges
        ]


@dataclass(frozen=True, kw_only=True)
class Instant(Field):
    """A UTC instant with up to nanosecond precision."""

    not_utc: str
    malformed: str

    @property
    def usual_text(self) -> str:
        return instants.STANDARD_INSTANT_PATTERN

    @property
    def canonical_text(self) -> Column:
        """The canonical string for a valid instant, including nanoseconds."""
        return instants.canonical_instant(self._was_read("padded"))

    @property
    def canonical_json(self) -> JsonParts:
        return ['"', self.canonical_text, '"']

    @property
    def extra_nanos(self) -> Column:
        """The nanoseconds truncated from a valid ``value``."""
        return instants.extra_nanos(self._was_read("padded"))

    def _defect(self, message: Message) -> Column:
        reason = super()._defect(message)
        if message.usual:
            return reason
        return reason.when(
            let(message.any_text(self), instants.is_outside_utc), self.not_utc
        )

    def _aspects(self, message: Message) -> dict[str, Column]:
        # Only a JSON string can match the instant format, so no type check is needed here.
        text = message.any_text(self)
        if message.usual:
            return {
                "value": text.try_cast("timestamp"),
                "padded": instants.pad_to_nanos(text),
            }
        return {
            "value": let(text, instants.parse_utc_instant),
            "padded": instants.pad_to_nanos(instants.normalize_utc_suffix(text)),
        }

    def _violations(self) -> list[Violation]:
        return [(self.value.isNull(), self.malformed)]


@dataclass(frozen=True)
class KeyRule:
    """The record key must equal ``subject`` after UUID normalisation."""

    subject: Uuid
    mismatch: str

    def error(self) -> Column:
        key = col("key")
        expected_key = self.subject.value
        key_matches = (key == expected_key) | (let(key, normalize_uuid) == expected_key)
        return when(_is_not_true(key_matches), self.mismatch)


@dataclass(frozen=True)
class ClockRule:
    """Clock skew check: ``subject`` may be at most ``tolerance`` ahead of broker time, to the nanosecond.

    The check does not use wall-clock time, so replays are deterministic.
    """

    subject: Instant
    tolerance: timedelta
    no_broker_time: str
    too_far_ahead: str

    def ahead_micros(self) -> Column:
        """Return event time minus broker time in microseconds; negative for past events."""
        return micros_between("timestamp", self.subject.value)

    def error(self) -> Column:
        ceil_skew_micros = self.ahead_micros() + (self.subject.extra_nanos > 0).cast(
            "long"
        )
        return first_match(
            [
                (col("timestamp").isNull(), self.no_broker_time),
                (ceil_skew_micros > to_micros(self.tolerance), self.too_far_ahead),
            ]
        )


@dataclass(frozen=True)
class EventContract:
    """Validation rules for one kind of message. The first violated rule determines the reason code.

    ``envelope`` is checked in order, then the fields that ``payloads`` lists for the message's
    ``type_field``. Extra fields are allowed and do not affect an event's identity.
    """

    no_message: str
    malformed: str
    not_an_object: str
    envelope: tuple[Field | KeyRule | ClockRule, ...]
    type_field: Choice
    payloads: tuple[tuple[str, tuple[Field, ...]], ...]

    @property
    def envelope_fields(self) -> tuple[Field, ...]:
        return tuple(rule for rule in self.envelope if isinstance(rule, Field))

    @property
    def payload_fields(self) -> tuple[Field, ...]:
        """The distinct payload fields across all event types."""
        return tuple(
            dict.fromkeys(member for _, members in self.payloads for member in members)
        )

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.envelope_fields + self.payload_fields

    def applies(self, payload_field: Field) -> Column:
        """Return whether ``payload_field`` applies to the message's event type."""
        event_types = [
            event_type
            for event_type, members in self.payloads
            if payload_field in members
        ]
        return self.type_field.value.isin(event_types)

    def with_clock_tolerance(self, tolerance: timedelta) -> "EventContract":
        """Return a copy of this contract with a different tolerance for producer clocks that run ahead."""
        envelope = tuple(
            replace(rule, tolerance=tolerance) if isinstance(rule, ClockRule) else rule
            for rule in self.envelope
        )
        return replace(self, envelope=envelope)
