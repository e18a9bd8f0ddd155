"""JSON parsing and value rendering for log payloads, as Spark column expressions.

A payload is accepted when, after optional white space, it starts with one
complete JSON object under strict rules (double quotes only, no NaN/Infinity,
comments or trailing commas).  Text after that object is ignored.  A repeated
key keeps its last value.

Everything here is built from Spark's own JSON reader (``from_json``) and
higher-order functions, so it runs inside the JVM on every executor:

* ``from_json(..., 'map<string,string>')`` keeps the members in input order,
  keeps repeated keys as separate entries, unescapes strings and renders every
  other value as compact JSON (floating-point numbers in Java ``Double``
  notation: ``1.5``, ``1000.0``, ``1.0E-4``).
* ``from_json(..., 'map<string,variant>')`` returns the same entries in the same
  order with their exact JSON types; it is only evaluated for rows that need
  types, because the string map alone cannot tell the string ``"[x]"`` from an
  array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options for strict JSON; the remaining strictness switches
# (comments, unquoted names, leading zeros, control characters) are off by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Member type names reported for parsed values.
JSON_TYPES = ("string", "number", "boolean", "null", "object", "array")

# One JSON token: a string, a bracket, comma or colon, or a literal.  Strings are matched
# possessively, so that a text with many thousand escapes cannot overflow the stack.
TOKEN = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^"{}\[\],:\s]++)'

_MEMBER = "struct<key:string,text:string,kind:string>"


def _schema_kind(schema: Column) -> Column:
    """JSON type name for the schema of a variant value."""
    return (
        F.when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def parse_object(text: Column) -> Column:
    """Strictly parse ``text`` as one JSON object: ``map<string,string>`` or NULL."""
    return F.from_json(text, "map<string,string>", STRICT_JSON)


def member_kinds(text: Column) -> Column:
    """JSON type of each top-level member of ``text``, aligned with ``parse_object``."""
    values = F.map_values(F.from_json(text, "map<string,variant>", STRICT_JSON))
    # Two steps, so that each value's schema is made once and not for every comparison.
    return F.transform(F.transform(values, F.schema_of_variant), _schema_kind)


def guessed_kind(text: Column) -> Column:
    """Object/array test from the text alone, for when typed parsing is unavailable.

    Used only as a fallback: a string member whose content is itself a JSON
    object or array cannot be told apart this way.
    """
    return (
        F.when(text.startswith("{") & F.from_json(text, "map<string,string>", STRICT_JSON).isNotNull(), F.lit("object"))
        .when(text.startswith("[") & F.from_json(text, "array<string>", STRICT_JSON).isNotNull(), F.lit("array"))
    )


def looks_nested(text: Column) -> Column:
    """True when a member's text could be an object or an array."""
    return text.startswith("{") | text.startswith("[")


def members(parsed: Column, kinds: Column | None = None) -> Column:
    """Members of a parsed object as ``array<struct<key, text, kind>>``, last value per key.

    ``kinds`` may be left out or NULL (types not computed); ``kind`` is then NULL too.
    Duplicate keys are rare, so the quadratic clean-up only runs on rows
    whose key list repeats.
    """
    keys = F.map_keys(parsed)
    pairs = F.zip_with(
        F.map_entries(parsed),
        F.array().cast("array<string>") if kinds is None else F.coalesce(kinds, F.array().cast("array<string>")),
        lambda e, k: F.struct(e["key"].alias("key"), e["value"].alias("text"), k.alias("kind")),
    )
    last_only = F.filter(
        pairs,
        lambda m, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), m["key"]),
    )
    return F.when(parsed.isNull(), F.lit(None).cast(f"array<{_MEMBER}>")).when(
        F.size(F.array_distinct(keys)) < F.size(keys), last_only
    ).otherwise(pairs)


def java_text(text: Column, kind: Column) -> Column:
    """Render one value the way Java's ``String.valueOf`` renders Jackson's map values.

    Strings are unquoted, numbers and booleans keep their text, JSON null is
    ``null``, objects become ``{k=v, k2=v2}`` in input order and arrays
    ``[v1, v2]``; nested values follow the same rules at any depth.
    """
    nested = kind.isin("object", "array")
    plain = F.when((kind == "number") & text.startswith('"'), F.btrim(text, F.lit('"'))).otherwise(text)  # "Infinity"
    return F.when(text.isNull(), F.lit("null")).when(
        nested, F.when(_repeats_keys(text), _render_last_values(text)).otherwise(_render_tokens(text))
    ).otherwise(plain)


def tokens(text: Column) -> Column:
    """The JSON tokens of ``text`` in order, white space left out."""
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(1))


def _spelled(token: Column) -> Column:
    """A token as Java writes it: strings without quotes and escapes."""
    string = F.when(
        F.contains(token, F.lit("\\")), F.get(F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>"), 0)
    ).otherwise(F.substring(token, F.lit(2), F.length(token) - 2))
    return F.when(token.startswith('"'), string).when(token == ":", F.lit("=")).when(token == ",", F.lit(", ")).otherwise(token)


def _render_tokens(text: Column) -> Column:
    """Java rendering of a nested value of any depth, token by token."""
    return F.array_join(F.transform(tokens(text), _spelled), "")


def _repeats_keys(text: Column) -> Column:
    """True when some object in ``text`` may repeat a key: a variant, which holds each key once, then has fewer."""
    colons = lambda t: F.size(F.filter(tokens(t), lambda x: x == ":"))
    return F.coalesce(colons(text) != colons(F.to_json(F.try_parse_json(text))), F.lit(True))


def changes_numbers(payload: Column) -> Column:
    """True where the reader may spell a number in another way: it keeps whole numbers as they are, all but ``-0``.

    Strings that look like such a number between commas count too.
    """
    return F.rlike(payload, F.lit(r"[:\[,]\s*+(?:-0|-?[0-9]++[.eE][0-9eE+-]*+)\s*+[,\]}]"))


def quote_numbers(payload: Column) -> Column:
    """``payload`` with each number as a string, which the reader then leaves as it is written.

    Every match goes on where the last one ended and steps over whole strings, so digits in strings stay as they are.
    Only for text that parses: some that does not would parse after this.
    """
    others = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    return F.regexp_replace(payload, others + r"(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def with_written_numbers(text: Column, kind: Column, quoted: Column) -> Column:
    """A value's text or compact JSON with its numbers as they were written.

    ``text`` is the reader's rendering of the value and ``quoted`` that of the same value after ``quote_numbers``.  Their
    tokens match one to one and differ only in numbers.
    """
    number = lambda token: F.substring(token, F.lit(2), F.length(token) - 2)
    merged = F.zip_with(tokens(text), tokens(quoted), lambda mine, theirs: F.when(mine == theirs, mine).otherwise(number(theirs)))
    return F.when(kind == "number", quoted).when(
        kind.isin("object", "array") & (text != quoted), F.array_join(merged, "")
    ).otherwise(text)


def _render_last_values(text: Column) -> Column:
    """The same for a value in which objects repeat keys: a key keeps its first place and its last value.

    The fold keeps a stack of the objects and arrays that are open, innermost first.  A closed one becomes an
    item of the one around it.
    """
    no_items = F.array().cast("array<struct<key:string,text:string>>")
    no_key = F.lit(None).cast("string")

    def opened(bracket: Column, key: Column = no_key, items: Column = no_items) -> Column:
        return F.struct(bracket.alias("bracket"), key.alias("key"), items.alias("items"))

    def with_item(outer: Column, value: Column) -> Column:
        item = F.struct(outer["key"].alias("key"), value.alias("text"))
        same = lambda other: other["key"] == outer["key"]
        replaced = F.transform(outer["items"], lambda other: F.when(same(other), item).otherwise(other))
        items = F.when(F.exists(outer["items"], same), replaced).otherwise(F.array_append(outer["items"], item))
        return opened(outer["bracket"], items=items)

    def closed(inner: Column, bracket: Column) -> Column:
        named = F.transform(inner["items"], lambda i: F.concat(F.coalesce(F.concat(i["key"], F.lit("=")), F.lit("")), i["text"]))
        return F.concat(inner["bracket"], F.array_join(named, ", "), bracket)

    def step(stack: Column, token: Column) -> Column:
        inner, around = F.get(stack, 0), F.slice(stack, F.lit(2), F.size(stack))
        further = F.slice(stack, F.lit(3), F.size(stack))
        on_top = lambda top, rest: F.concat(F.array(top), rest)
        return (
            F.when(token.isin(",", ":"), stack)
            .when(token.isin("{", "["), on_top(opened(token), stack))
            .when(token.isin("}", "]"), on_top(with_item(F.get(around, 0), closed(inner, token)), further))
            .when((inner["bracket"] == "{") & inner["key"].isNull(), on_top(opened(inner["bracket"], _spelled(token), inner["items"]), around))
            .otherwise(on_top(with_item(inner, _spelled(token)), around))
        )

    whole = F.aggregate(tokens(text), F.array(opened(F.lit("["))), step)
    return F.get(F.get(whole, 0)["items"], 0)["text"]


def json_text(text: Column) -> Column:
    """Render a value keeping objects and arrays as compact JSON (NULL becomes ``null``)."""
    return F.coalesce(text, F.lit("null"))
