"""Extract named fields from JSON text while tracking their original JSON types.

Distinguishing ``7`` from ``"7"`` and null from missing, and detecting trailing content, takes three
passes of Spark's JSON parser. Most messages can skip these: they are single-line, have no escapes,
and contain only the expected objects, strings and integers, in any order. On this *fast path*, one
regular expression both validates the layout and extracts the values. All other messages fall back
to the full parse, which gives the same result.

The parsing logic is returned as *steps*: mappings for successive ``withColumns`` calls. Naming each
intermediate result keeps Catalyst from repeating a parse wherever its result is used.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    isnotnull,
    lit,
    named_struct,
    octet_length,
    regexp_replace,
    schema_of_variant,
    split,
    try_element_at,
    try_variant_get,
    when,
)

from event_refinery.functions.branches import let

Step = dict[str, Column]

# The JSON types that a field can declare as its expected type.
STRING = "string"
INTEGER = "integer"
OBJECT = "object"

# Intermediate struct column that holds each message's parsed fields.
PARSED_COLUMN = "_reading"

_PLAIN_TEXT = r'[^"\\\x00-\x1f]++'
_PLAIN_INTEGER = r"0|-?[1-9]\d*+"
_UNLIMITED = str(2**31 - 1)

_QUOTED = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_CHARACTER = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
# The parser has a non-configurable limit of 50,000 characters per field name, so truncate names to this length.
_MAX_FIELD_NAME_LENGTH = 20_000

# A number whose fraction or exponent may not fit in a double, and two Unicode noncharacters used to mark it.
_HIGH_PRECISION_NUMBER = (
    r"-?(?=\d++[.eE])(?=[\d.]{17}|[\d.]++[eE][+-]?\d{3})[\d.eE+-]++"
)
_NUMBER_MARKER = "\ufdd0\ufdef"


@dataclass(frozen=True)
class JsonField:
    """A field to extract, defined by its dotted path and expected JSON type."""

    path: str
    expected: str

    @property
    def name(self) -> str:
        return self.path.rpartition(".")[2]

    @property
    def parent(self) -> str:
        return self.path.rpartition(".")[0]

    @property
    def usual_text(self) -> str:
        """The fast-path regex for this field's non-empty value. It must not contain capture groups."""
        return _PLAIN_INTEGER if self.expected == INTEGER else _PLAIN_TEXT


class Message(ABC):
    """Column expressions for accessing one message. Duplicate keys resolve to the last value."""

    # Whether the message is on the fast path, where each value is known to match its field's pattern.
    usual: bool
    is_well_formed: Column
    is_object: Column

    @abstractmethod
    def text(self, field: JsonField) -> Column:
        """Return the field's text if it has the expected type, otherwise null. Objects return ``{}``."""

    @abstractmethod
    def any_text(self, field: JsonField) -> Column:
        """Return a string's content, or compact JSON for any other non-null value. For non-object fields only."""

    @abstractmethod
    def lacks(self, field: JsonField) -> Column:
        """Return whether the field is missing. An explicit null counts as present."""

    def may_have_other_fields(self) -> Column:
        """Return false only if the message is known to have no unexpected fields."""
        return lit(True)


def parse_json(
    message: Column, schema: str, strict: bool = True, **options: str
) -> Column:
    """Parse the first JSON value in ``message``. NaN is always rejected; ``strict`` also rejects single quotes.

    The nesting limit of 1,000 is kept: variants are built recursively, and 1,900 levels overflow the stack.
    """
    options |= {
        "allowSingleQuotes": str(not strict).lower(),
        "allowNonNumericNumbers": "false",
        "maxNumLen": _UNLIMITED,
        "maxStringLen": _UNLIMITED,
    }
    return from_json(message, schema, options)


def truncate_field_names(message: Column) -> Column:
    """Truncate well-formed but oversized field names in ``message`` to a length the parser accepts."""
    head = f'"{_CHARACTER}{{{_MAX_FIELD_NAME_LENGTH}}}+'
    tail = rf'{_CHARACTER}++"\s*+:'
    long_name_pattern = (
        rf"""(?s)\G((?:[^"']++|(?!{head}{tail})(?:{_QUOTED}))*+{head}){tail}"""
    )
    is_long = octet_length(message) > _MAX_FIELD_NAME_LENGTH
    return when(is_long, regexp_replace(message, long_name_pattern, '$1":')).otherwise(
        message
    )


def _quote_high_precision_numbers(message: Column) -> Column:
    """Wrap high-precision numbers in marked strings so the parser does not round them through a double."""
    number_pattern = rf"""(?s)\G((?:[^"'\d-]++|{_QUOTED}|(?!{_HIGH_PRECISION_NUMBER})[\d.eE+-]++)*+)({_HIGH_PRECISION_NUMBER})"""
    return regexp_replace(
        message, number_pattern, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def parse_single_value(message: Column) -> Column:
    """Parse ``message`` as a variant, returning null unless it is exactly one standard JSON value.

    Spark's parser ignores anything after the first value. No trailing content is valid in both an
    array and an object, so the message must parse when wrapped in each.
    """
    as_element = parse_json(concat(lit("["), message, lit("]")), "variant")
    as_member = parse_json(concat(lit('{"v":'), message, lit("}")), "variant")
    return when(as_element.isNotNull(), try_variant_get(as_member, "$.v", "variant"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``.

    ``schema_of_variant`` is only called on scalars, because it overflows the stack on deeply nested values.
    """
    type_names = create_map(
        *map(lit, ("STRING", STRING, "BOOLEAN", "boolean", "VOID", "null"))
    )
    return (
        when(try_variant_get(value, "$", "map<string,variant>").isNotNull(), OBJECT)
        .when(try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
        .when(
            value.isNotNull(),
            coalesce(
                try_element_at(type_names, schema_of_variant(value)), lit("number")
            ),
        )
    )


def _get_child_fields(fields: Sequence[JsonField], parent: str) -> list[JsonField]:
    return [field for field in fields if field.parent == parent]


def _build_schema(fields: Sequence[JsonField], leaf_type: str, parent: str = "") -> str:
    """Build a DDL struct schema that mirrors the nesting of ``fields``, using ``leaf_type`` for every leaf."""

    def get_field_type(field: JsonField) -> str:
        return (
            _build_schema(fields, leaf_type, field.path)
            if field.expected == OBJECT
            else leaf_type
        )

    members = ",".join(
        f"`{field.name}`:{get_field_type(field)}"
        for field in _get_child_fields(fields, parent)
    )
    return f"struct<{members}>"


def _get_nested_field(struct: Column, field: JsonField) -> Column:
    return reduce(lambda parent, name: parent[name], field.path.split("."), struct)


def _build_layout_pattern(
    fields: Sequence[JsonField], parent: str = ""
) -> tuple[str, list[str]]:
    """Return the fast-path regex for an object, and the field path of each capture group.

    An object's group captures its opening brace. The path ``PARENT.*`` represents unexpected members.
    """
    members = _get_child_fields(fields, parent)
    alternatives = []
    paths = []
    for field in members:
        name = re.escape(field.name)
        paths.append(field.path)
        if field.expected == OBJECT:
            nested_pattern, nested_paths = _build_layout_pattern(fields, field.path)
            # Reject duplicate object keys, which would leave stale captures from the first occurrence.
            alternatives.append(rf'{name}": ?(?=(.)){nested_pattern}(?!.*"{name}")')
            paths += nested_paths
        else:
            quote = '"' if field.expected == STRING else ""
            alternatives.append(f'{name}": ?{quote}({field.usual_text}){quote}')
    expected = "|".join(re.escape(field.name) for field in members)
    alternatives.append(
        f'(?!(?:{expected})")({_PLAIN_TEXT})": ?(?:"{_PLAIN_TEXT}"|{_PLAIN_INTEGER}|true|false|null)'
    )
    member_pattern = "|".join(alternatives)
    return rf'\{{(?:"(?:{member_pattern})(?:, ?(?=")|(?=\}})))*+\}}', [
        *paths,
        f"{parent}.*",
    ]


def _build_struct(members: dict[str, Column]) -> Column:
    return named_struct(
        *(arg for name, member in members.items() for arg in (lit(name), member))
    )


class _FastPathMessage(Message):
    """A message backed by an array of regex captures, limited to the requested paths recorded in ``asked``."""

    usual = True

    def __init__(self, cut: Column, paths: Sequence[str]):
        self.is_well_formed = self.is_object = lit(True)
        self.asked: list[str] = []
        self._cut, self._paths = cut, paths

    def text(self, field: JsonField) -> Column:
        return (
            when(~self.lacks(field), "{}")
            if field.expected == OBJECT
            else self.any_text(field)
        )

    def any_text(self, field: JsonField) -> Column:
        text = self._text_or_empty(field.path)
        return when(text != "", text)

    def lacks(self, field: JsonField) -> Column:
        return self._text_or_empty(field.path) == ""

    def may_have_other_fields(self) -> Column:
        return (
            concat(
                *(
                    self._text_or_empty(path)
                    for path in self._paths
                    if path.endswith(".*")
                )
            )
            != ""
        )

    def _text_or_empty(self, path: str) -> Column:
        if path not in self.asked:
            self.asked.append(path)
        return get(self._cut, self.asked.index(path))


class _ParsedMessage(Message):
    """A fully parsed message, backed by a ``document`` variant and structs of its ``values`` and ``texts``."""

    usual = False

    def __init__(
        self, document: Column, values: Column, texts: Column, parses_leniently: Column
    ):
        self.is_well_formed = document.isNotNull() | parses_leniently
        self.is_object = values.isNotNull()
        self._document = document
        self._values = values
        self._texts = texts

    def text(self, field: JsonField) -> Column:
        value = _get_nested_field(self._values, field)
        text = _get_nested_field(self._texts, field)
        if field.expected == OBJECT:
            return when(value.isNotNull(), "{}")
        is_string = json_type(value) == STRING
        return when(
            (
                is_string
                if field.expected == STRING
                else text.rlike(r"\A-?\d+\z") & ~is_string
            ),
            text,
        )

    def any_text(self, field: JsonField) -> Column:
        # The texts struct may hold partial results from malformed JSON, or from an object replaced by a duplicate key.
        text = when(
            _get_nested_field(self._values, field).isNotNull(),
            _get_nested_field(self._texts, field),
        )
        return regexp_replace(text, f'"?{_NUMBER_MARKER}"?', "")

    def lacks(self, field: JsonField) -> Column:
        if field.expected == OBJECT:
            return try_variant_get(
                self._document, f"$.{field.path}", "variant"
            ).isNull()
        return _get_nested_field(self._values, field).isNull()


def build_parse_steps(
    source_col: str,
    fields: Sequence[JsonField],
    extract: Callable[[Message], dict[str, Column]],
    strict: bool = True,
) -> list[Step]:
    """Build steps that parse the JSON in ``source_col`` and store the output of ``extract`` in ``PARSED_COLUMN``.

    ``fields`` must list every expected field, including the parents of nested fields. If ``strict`` is false,
    single quotes are allowed, trailing content is ignored, and a message with an unescaped control character
    in a string counts as well formed, although none of its fields can be extracted.
    """
    message, (layout_pattern, paths) = col("_message"), _build_layout_pattern(fields)
    fast_path_message = _FastPathMessage(col("_cut"), paths)
    fast_path_result = _build_struct(extract(fast_path_message))

    # The replacement leaves a message unchanged if it does not match the fast-path layout.
    replacement = '"'.join(
        f"${paths.index(path) + 1}" for path in fast_path_message.asked
    )
    replaced = regexp_replace(message, rf"(?s)\A{layout_pattern}\z", replacement)
    captures = when(col("_replaced") != message, split("_replaced", '"'))

    def extract_from_full_parse(full_parse: Column) -> Column:
        document = full_parse["document"]
        texts = full_parse["texts"]
        members = try_variant_get(document, "$", _build_schema(fields, "variant"))
        lenient_variant = parse_json(
            message, "variant", strict, allowUnquotedControlChars="true"
        )
        parses_leniently = lit(False) if strict else lenient_variant.isNotNull()
        return let(
            members,
            lambda values: _build_struct(
                extract(_ParsedMessage(document, values, texts, parses_leniently))
            ),
        )

    variant = (
        parse_single_value(message)
        if strict
        else parse_json(message, "variant", strict)
    )
    json_text = message if strict else _quote_high_precision_numbers(message)
    full_parse = _build_struct(
        {
            "document": variant,
            "texts": parse_json(json_text, _build_schema(fields, "string"), strict),
        }
    )
    result = when(isnotnull("_cut"), fast_path_result).otherwise(
        let(full_parse, extract_from_full_parse)
    )
    return [
        {"_message": truncate_field_names(col(source_col))},
        {"_replaced": replaced},
        {"_cut": captures},
        {PARSED_COLUMN: result},
    ]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session so variants keep the last value of a duplicate key. Spark has no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Add the columns of each step to ``df``."""
    allow_duplicate_keys(df.sparkSession)
    for step in steps:
        df = df.withColumns(step)
    return df
