"""Scalar column functions shared by the operators.

All of them build native Spark expressions (regular expressions, JSON and
VARIANT functions, casts), so Catalyst can fold, push down and code-generate
them; none of them runs Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from questionnaire_spark import schemas

# White space as Python's str.strip() understands it: ASCII white space and
# separators, NEL, no-break space and the Unicode space characters.
WHITE_SPACE = (r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
               r"\x{202f}\x{205f}\x{3000}]")
# JSON's own insignificant white space.
JSON_SPACE = r"[ \t\n\r]"

_INTEGER_TEXT = rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$"
_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
_DATE_EXACT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_VARIANT_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def python_trim(c: Column) -> Column:
    """Strip leading and trailing white space (Unicode-aware, like ``str.strip``)."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(c: Column) -> Column:
    """True for null text or text that is empty after trimming."""
    return c.isNull() | c.rlike(rf"^{WHITE_SPACE}*$")


def strict_integer(c: Column) -> Column:
    """Text as bigint when, trimmed, it is an optional sign and digits in range.

    Applied to JSON values read as text this accepts integral JSON numbers and
    quoted integers with surrounding white space; fractions, exponents, other
    text, booleans, nested values, nulls and out-of-range numbers give null.
    """
    return F.regexp_extract(c, _INTEGER_TEXT, 1).try_cast("bigint")


def leading_date(c: Column) -> Column:
    """The leading ``YYYY-MM-DD`` of a text when it is a real calendar date."""
    return F.try_to_date(F.regexp_extract(c, _DATE_PREFIX, 1), "yyyy-MM-dd")


def date_exact(c: Column) -> Column:
    """The date when the whole text is exactly a real ``YYYY-MM-DD``, else null."""
    return F.when(c.rlike(_DATE_EXACT), F.try_to_date(c, "yyyy-MM-dd"))


def date_loose_prefix(c: Column) -> Column:
    """The permissive check: the text merely begins with a ``dddd-dd-dd`` shape."""
    return F.coalesce(c.rlike(_DATE_PREFIX), F.lit(False))


def plain_decimal(c: Column) -> Column:
    """Trimmed text as decimal(38,10) when it is a plain decimal number.

    Grouping commas, currency signs, exponents and words give null.
    """
    t = python_trim(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("decimal(38,10)"))


def day_first_date(c: Column) -> Column:
    """Trimmed text as a date when it is a real YYYY-MM-DD or DD/MM/YYYY."""
    t = python_trim(c)
    return F.coalesce(date_exact(t), F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                                            F.try_to_date(t, "dd/MM/yyyy")))


def whole_number(c: Column) -> Column:
    """Text as bigint when it is an integer, or one followed by a point and only zeros."""
    return strict_integer(F.regexp_replace(python_trim(c), r"^([+-]?[0-9]+)\.0+$", "$1"))


def grouped_decimal(c: Column) -> Column:
    """:func:`plain_decimal` that also takes commas grouping the whole part in threes."""
    t = python_trim(c)
    grouped = t.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$")
    return plain_decimal(F.when(grouped, F.replace(t, F.lit(","), F.lit(""))).otherwise(t))


def utf8_text(content: Column) -> Column:
    """Binary content decoded as UTF-8, byte for byte; null when not valid UTF-8."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def member_kind(member: Column) -> Column:
    """Route an archive member by its name: project list, response file or other."""
    return (F.when(member.endswith(schemas.PROJECT_LIST_SUFFIX), F.lit("projects"))
            .when(member.endswith(schemas.RESPONSE_FILE_SUFFIX), F.lit("responses"))
            .otherwise(F.lit("other")))


def json_array_framed(text: Column) -> Column:
    """Whether text is framed as one JSON array: '[' first and ']' last, white space aside."""
    return F.coalesce(text.rlike(rf"^{JSON_SPACE}*\[") & text.rlike(rf"\]{JSON_SPACE}*$"),
                      F.lit(False))


def is_json_object(json_text: Column) -> Column:
    """Whether JSON text produced by the JSON reader holds an object."""
    return F.coalesce(json_text.startswith("{"), F.lit(False))


def canonical_json(json_text: Column) -> Column:
    """JSON text in a canonical form (sorted keys, no insignificant white space).

    Two texts with the same parsed value give the same canonical text, so it
    serves as an equality key for "compared as parsed JSON". Text that has no
    such form, for instance an object that repeats a key, stays as it is.
    """
    return F.coalesce(F.to_json(F.try_parse_json(json_text)), json_text)


def variant_number(v: Column) -> Column:
    """Whether a VARIANT value is a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_VARIANT_NUMBER), F.lit(False))


def response_path(project_id: Column, entity_name: Column) -> Column:
    """Path of a project's response file inside an export archive.

    ``<id>_<entity name with plain spaces removed>/responses/responses.json``;
    only U+0020 is removed, so tabs, no-break spaces, accents, case and '/'
    stay. A null name gives a null path.
    """
    return F.when(
        entity_name.isNotNull(),
        F.concat(project_id.cast("string"), F.lit("_"),
                 F.replace(entity_name, F.lit(" "), F.lit("")),
                 F.lit(schemas.RESPONSE_FILE_TAIL)))


def unsafe_member_name(member: Column) -> Column:
    """A member name that would escape an unpack directory.

    Absolute names (leading '/' or '\\') and names with a '..' segment,
    segments being split on both slash kinds; '...' or 'a..b' are safe.
    """
    return member.rlike(r"^[/\\]") | member.rlike(r"(^|[/\\])\.\.([/\\]|$)")


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """All pairs equal, a null matching only a null."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])
