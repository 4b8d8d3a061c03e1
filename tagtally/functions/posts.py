"""Column expressions that decode post JSON.

All of them are built-in Spark expressions, so parsing runs in the JVM next to
the scan and never crosses into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtally.schemas import POST_IN_LIST

# Strict JSON: no single quotes, no NaN/Infinity, no leading zeros, no control
# characters inside strings.  Anything else lands in ``_corrupt``.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}


def parse_post_json(value: Column) -> Column:
    """Decode one message as the first of two list elements (null for null input).

    Spark's parser stops at the end of the first JSON value and ignores what
    follows.  The second element, which holds the text's hash, must therefore
    come right after the message; ``post_of`` and ``malformed_reason`` read the
    result.
    """
    listed = F.concat(F.lit('{"m":['), value, F.lit(',{"_end":'), F.xxhash64(value).cast("string"), F.lit("}]}"))
    return F.from_json(listed, POST_IN_LIST, JSON_OPTIONS)


def post_of(parsed: Column) -> Column:
    """The decoded message itself."""
    return F.get(parsed["m"], 0)


def id_text(value: Column, path: str) -> Column:
    """The id of an object inside a message, as text: its ``id_str`` or else its ``id``."""
    return F.coalesce(F.get_json_object(value, f"{path}.id_str"), F.get_json_object(value, f"{path}.id"))


def written_id(value: Column, post_id: Column) -> Column:
    """A post's id with its digits as the message has them.

    Spark decodes numbers with a fraction or an exponent and writes them anew, so these
    are looked up in the text.
    """
    found = F.regexp_extract_all(value, F.lit(r'"id"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(found, lambda x: x.try_cast("double") == post_id.try_cast("double"))
    return F.when(post_id.rlike("[0-9][.eE]"), F.coalesce(F.get(same, 0), post_id)).otherwise(post_id)


def _closes_list(value: Column) -> Column:
    """Whether the text ends the list that it was put in and begins another of the same name.

    Only text with such a name after a list is decoded again, in a list without a name.
    """
    end = F.xxhash64(value).cast("string")
    alone = F.get_json_object(F.concat(F.lit("["), value, F.lit(","), end, F.lit("]")), "$[1]")
    return F.when(value.rlike(r'\]\s*,\s*"(m|\\u006[dD])"\s*:'), ~F.coalesce(alone == end, F.lit(False))).otherwise(False)


def _has_null_element(arr: Column) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x.isNull()), F.lit(False))


def malformed_reason(value: Column, parsed: Column) -> Column:
    """Why a message yields no post, or null when it is a valid post.

    ``null`` for a null value, ``blank`` for empty or white-space-only text and
    ``malformed`` for text that is not one complete JSON object or whose ``entities``,
    ``hashtags`` or ``user_mentions`` have the wrong type.  Wrong types show up
    as a corrupt record; a null element inside an entity list is not an object
    either and is rejected explicitly.
    """
    post = post_of(parsed)
    ents = post["entities"]
    whole = (F.size(parsed["m"]) == 2) & post.isNotNull() & (F.get(parsed["m"], 1)["_end"] == F.xxhash64(value))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value.rlike(r"\A\s*\z"), F.lit("blank"))
        .when(
            parsed["_corrupt"].isNotNull()
            | ~F.coalesce(whole, F.lit(False))
            | _closes_list(value)
            | _has_null_element(ents["hashtags"])
            | _has_null_element(ents["user_mentions"]),
            F.lit("malformed"),
        )
    )


def entity_texts(arr: Column, field: str) -> Column:
    """The texts of an entity list in array order, skipping missing texts."""
    return F.coalesce(
        F.filter(F.transform(arr, lambda e: e[field]), lambda t: t.isNotNull()),
        F.array().cast("array<string>"),
    )


def post_kind(reason: Column, is_delete: Column, is_limit: Column, n_criteria: Column) -> Column:
    """Intake class of a message: its malformed reason, a notice kind, or
    whether it carries any criteria."""
    return (
        F.when(reason.isNotNull(), reason)
        .when(is_delete, F.lit("delete"))
        .when(is_limit, F.lit("limit"))
        .when(n_criteria > 0, F.lit("with_criteria"))
        .otherwise(F.lit("no_criteria"))
    )
