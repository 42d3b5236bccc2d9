"""Reading event and plan XML held in string columns, with Spark's XML parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parser would drop blanks around a text, and take a text of "null" for NULL.
_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "nullValue": "\u0001"}
_BEFORE = r"(?s)\A(?:\s+|<!--.*?-->|<\?.*?\?>)*+"  # blanks, comments, the declaration and other instructions
_AFTER = r"(?:\s+|<!--.*?-->|<\?.*?\?>)*+\z"


def _parsed(payload: Column, root: str, content: str) -> tuple[Column, Column]:
    """The elements `<root>` of a payload, and whether it is one of them and well-formed.

    The parser reads the first element it meets and ignores what follows, so the payload is
    put inside an outer element, where a second root shows. XML turns the line breaks CR and
    CR LF into LF; those between tags are written as references, which stay.
    """
    body = F.regexp_replace(payload, _BEFORE, "")
    kept = F.when(body.contains("\r"), F.regexp_replace(F.rtrim(body, F.lit(" \t\r\n")), r"\r(?![^<]*>)", "&#13;")).otherwise(body)
    parsed = F.from_xml(F.concat(F.lit("<outer>"), kept, F.lit("</outer>")), f"`{root}` ARRAY<{content}>, _corrupt_record STRING", _OPTIONS)
    whole = body.rlike(rf"(?s)\A<{root}[\s>/]") & (body.rlike(rf"(?s)</{root}\s*>{_AFTER}") | body.rlike(rf"(?s)\A<{root}[^>]*/>{_AFTER}"))
    return parsed[root], F.coalesce(whole & parsed["_corrupt_record"].isNull() & (F.size(parsed[root]) == 1), F.lit(False))


def parse_element(payload: Column, root: str, content: str) -> Column:
    """The content of a payload that is one well-formed `<root>` element, else NULL.

    `content` is a type as `from_xml` takes it. Comments and a declaration may stand around the element.
    """
    elements, good = _parsed(payload, root, content)
    return F.when(good, elements[0])


def is_well_formed(payload: Column, root: str) -> Column:
    """TRUE when `payload` is one well-formed `<root>` element, with comments or a declaration around it at most."""
    return _parsed(payload, root, "STRING")[1]


def named_value(items: Column, name: str) -> Column:
    """The value of the first of some (_name, value) elements with the given name, NULL when absent."""
    return F.get(F.filter(items, lambda x: x["_name"] == name), F.lit(0))["value"]
