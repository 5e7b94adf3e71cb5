"""SQL expressions that validate and parse chat and gift JSON payloads.

``from_json`` alone is too permissive for strict decoding: it ignores unknown fields and does not
distinguish the string ``"1.9"`` from the number ``1.9``. Strings and numbers are therefore tagged
first (``"abc"`` becomes ``"|abc"`` and ``12`` becomes ``"12|"``). The object is then parsed as a
map of tagged tokens, and each field's type determines which tokens it accepts.

Most payloads are *plain*: all fields in canonical order, with no escapes, extra whitespace or
quoted numbers. These take a fast path that validates the payload with one regex match and extracts
only the fields a query uses, which is several times cheaper than token-based parsing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from roomtide.functions.clock import CLOCK_PATTERN, DATE_PATTERN, from_millis_sql

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_JSON_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*+:)"
)


@dataclass(frozen=True)
class FieldType:
    """Parsing rules for a field type. In both SQL templates, ``@`` is the input placeholder."""

    sql_type: str
    plain_pattern: str
    from_plain: str
    from_token: str
    when_missing: str = "NULL"


def _parse_integer_sql(sql_type: str) -> str:
    return rf"""CASE
        WHEN @ RLIKE r'^\|-?[0-9]+\z' THEN try_cast(substr(@, 2) AS {sql_type})
        WHEN @ RLIKE r'^[-0-9.]+\|'
            THEN try_cast(substring_index(btrim(@, '|'), '.', 1) AS {sql_type})
        WHEN @ RLIKE r'^[-0-9]' THEN try_cast(try_cast(btrim(@, '|') AS double) AS {sql_type})
    END"""


INTEGER = FieldType(
    sql_type="int",
    plain_pattern="[1-9][0-9]{0,8}+|1[0-9]{9}|0",
    from_plain="int(@)",
    from_token=_parse_integer_sql("int"),
    when_missing="0",
)
ID = replace(INTEGER, sql_type="bigint")
LONG = FieldType(
    sql_type="bigint",
    plain_pattern="[1-9][0-9]{0,17}+",
    from_plain="bigint(@)",
    from_token=_parse_integer_sql("bigint"),
)
TEXT = FieldType(
    sql_type="string",
    plain_pattern=r'"[^"\\\x00-\x1f]*+"|null',
    from_plain="""if(@ = 'null', NULL, replace(@, '"'))""",
    from_token="""CASE
        WHEN startswith(@, '|') THEN substr(@, 2)
        WHEN left(@, 1) NOT IN ('{', '[') THEN btrim(@, '|')
    END""",
)
TIME = FieldType(
    sql_type="timestamp",
    plain_pattern="[1-9][0-9]{0,13}+",
    from_plain="timestamp_millis(bigint(@))",
    from_token=rf"""CASE
        WHEN @ RLIKE r'^-?[0-9]+\|' THEN {from_millis_sql("try_cast(btrim(@, '|') AS bigint)")}
        WHEN @ RLIKE r'^\|{DATE_PATTERN}T{CLOCK_PATTERN}\.[0-9]{{3}}Z\z'
            THEN try_cast(substr(@, 2) AS timestamp)
    END""",
)


@dataclass(frozen=True)
class Field:
    """A payload field's JSON key, output column name and type."""

    name: str
    column: str
    type: FieldType


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _tag_json_tokens_sql(payload: str) -> str:
    return f"""regexp_replace({payload}, r'(?s){_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}', '"$2|$1"')"""


@dataclass(frozen=True)
class PayloadFormat:
    """The schema of a payload type, with fields in producer order. The last must be numeric.

    Parsing produces a *record*: a struct of ``fields`` (each null if missing or of the wrong type)
    and ``reason`` (why strict decoding rejects the payload, or null if it is valid).
    """

    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def is_plain(self, payload: str) -> str:
        """Build a SQL predicate that checks whether the payload is plain, and therefore valid."""
        fields_pattern = ",".join(
            f'"{f.name}":(?:{f.type.plain_pattern})' for f in self.fields
        )
        return rf"{payload} RLIKE r'^\{{{fields_pattern}\}}\z'"

    def plain_value(self, payload: str, field: Field) -> str:
        """Build SQL that extracts a field from a plain payload, searching from the nearer end."""
        index = self.fields.index(field)
        key = f"""'"{field.name}":'"""
        after_key = f"substring_index({payload}, {key}, -1)"
        if field == self.fields[-1]:
            raw_value = f"substring_index({after_key}, '}}', 1)"
        else:
            next_key = f"""',"{self.fields[index + 1].name}":'"""
            raw_value = f"substring_index({after_key}, {next_key}, 1)"
            if index < len(self.fields) // 2:
                raw_value = f"substring_index(substring_index({payload}, {next_key}, 1), {key}, -1)"
        return field.type.from_plain.replace("@", raw_value)

    def parse_object(self, payload: str) -> str:
        """Build SQL that parses a record from a payload expected to start with a JSON object."""
        token_map = f"from_json({_tag_json_tokens_sql(payload)}, 'map<string,string>', {STRICT_JSON_OPTIONS})"
        return _let_sql("members", token_map, self._record("members"))

    def parse_list(self, payload: str) -> str:
        """Build SQL that parses a leading JSON array of objects into records, or yields null."""
        elements = (
            f"from_json(tagged, 'array<map<string,string>>', {STRICT_JSON_OPTIONS})"
        )
        records = f"transform(elements, members -> {self._record('members')})"
        # from_json silently drops unparseable elements, so compare array lengths to detect them.
        checked_records = (
            f"if(size(elements) = json_array_length(tagged), {records}, NULL)"
        )
        return _let_sql(
            "tagged",
            _tag_json_tokens_sql(payload),
            _let_sql("elements", elements, checked_records),
        )

    def _record(self, token_map: str) -> str:
        tokens, values, bad_value_checks = [], [], []
        for field in self.fields:
            matching_entries = f"filter(map_entries({token_map}), member -> member.key = '|{field.name}')"
            token = f"tokens.{field.column}"
            value = field.type.from_token.replace("@", token)
            tokens.append(
                f"'{field.column}', try_element_at({matching_entries}, -1).value"
            )
            values.append(f"'{field.column}', cast({value} AS {field.type.sql_type})")
            bad_value_checks.append(
                f"({token} IS NOT NULL AND typed.{field.column} IS NULL)"
            )
        known_keys = ", ".join(f"'|{field.name}'" for field in self.fields)
        reject_reason = f"""CASE
            WHEN {token_map} IS NULL THEN 'not_object'
            WHEN exists(map_keys({token_map}), name -> name NOT IN ({known_keys})) THEN 'unknown_field'
            WHEN {" OR ".join(bad_value_checks)} THEN 'bad_value'
        END"""
        record = f"named_struct('fields', typed, 'reason', {reject_reason})"
        typed_record = _let_sql("typed", f"named_struct({', '.join(values)})", record)
        return _let_sql("tokens", f"named_struct({', '.join(tokens)})", typed_record)


# Field names and types that producers use in chat and gift payloads.
CHAT = PayloadFormat(
    (
        Field("uid", "uid", ID),
        Field("snick", "snick", TEXT),
        Field("content", "chat_text", TEXT),
        Field("date", "sent_at", TIME),
        Field("rid", "rid", ID),
    )
)
GIFT = PayloadFormat(
    (
        Field("uid", "uid", ID),
        Field("gid", "gid", ID),
        Field("nickName", "nick_name", TEXT),
        Field("giftName", "gift_label", TEXT),
        Field("rid", "rid", ID),
        Field("bid", "bid", TEXT),
        Field("sid", "sid", ID),
        Field("time", "sent_ms", LONG),
        Field("giftType", "gift_type", INTEGER),
    )
)
