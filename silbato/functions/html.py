"""Finding the JSON scripts embedded in an HTML page, on the JVM.

One regular expression walks the page left to right and matches either an
HTML comment or a whole <script> element, so scripts inside comments are
consumed by the comment match and never reported. Tag and attribute names
ignore case; attribute values are compared exactly.
"""

from pyspark.sql import Column, functions as F

from silbato import feed

# A start tag; quoted attribute values may hold any character.
_SCRIPT_TAG = r"""<script(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# An HTML comment, or a whole <script> element.
SCRIPT_OR_COMMENT = rf"(?is)<!--.*?-->|{_SCRIPT_TAG}.*?</script\s*>"
START_TAG = rf"(?is)^{_SCRIPT_TAG}"
# A whole <script> element with its text (group 1).
SCRIPT_ELEMENT = rf"(?is)^{_SCRIPT_TAG}(.*)</script\s*>$"
# One attribute with its value, if any.
ATTRIBUTE = r"""(?s)[^\s"'<>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+))?"""


def _attribute(tag: Column, name: str) -> Column:
    """Value of a start tag's first attribute of this name ('' when absent)."""
    own = F.filter(F.regexp_extract_all(tag, F.lit(ATTRIBUTE), F.lit(0)), lambda a: a.rlike(rf"(?is)^{name}\s*(=|$)"))
    value = F.regexp_replace(F.try_element_at(own, F.lit(1)), rf"(?is)^{name}\s*=?\s*", "")
    return F.coalesce(F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2"), F.lit(""))


def scripts(html: Column) -> Column:
    """The page's script elements in document order: array<struct<pos, id, type, text>>.

    The page is scanned once; each matched element is then split into its
    start tag and text, and comment matches are dropped.
    """
    matches = F.regexp_extract_all(html, F.lit(SCRIPT_OR_COMMENT), F.lit(0))
    elements = F.filter(F.transform(matches, lambda m, i: F.struct(i.alias("pos"), m.alias("m"))),
                        lambda e: F.lower(F.substring(e["m"], 1, 7)) == "<script")
    split = F.transform(elements, lambda e: F.struct(
        e["pos"].alias("pos"),
        F.regexp_extract(e["m"], START_TAG, 0).alias("tag"),
        F.regexp_extract(e["m"], SCRIPT_ELEMENT, 1).alias("text")))
    return F.transform(split, lambda e: F.struct(
        e["pos"].alias("pos"), _attribute(e["tag"], "id").alias("id"), _attribute(e["tag"], "type").alias("type"),
        e["text"].alias("text")))


def main_script_text(found: Column) -> Column:
    """Text of the first script whose id is exactly __NEXT_DATA__, whatever its type."""
    return F.try_element_at(F.filter(found, lambda s: s["id"] == feed.NEXT_DATA_ID), F.lit(1))["text"]


def other_json_texts(found: Column) -> Column:
    """Texts of the other scripts whose type is exactly application/json, in document order."""
    main_pos = F.try_element_at(F.filter(found, lambda s: s["id"] == feed.NEXT_DATA_ID), F.lit(1))["pos"]
    return F.transform(
        F.filter(found, lambda s: (s["type"] == feed.JSON_SCRIPT_TYPE) & (s["pos"] != F.coalesce(main_pos, F.lit(-1)))),
        lambda s: s["text"])
