"""Parse tables from browser-serialized HTML. Assumes closed, lowercase tags and no nesting."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    reflect,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from cardflow.functions.text import strip

# Matches the rest of a tag after its name. Quoted attribute values may contain '>'.
_TAG_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_COMMENT_SCRIPT_OR_STYLE = r"(?s)<(?:!--.*?-->|(script|style)(?=[\s>]).*?</\1>)"
_ATTRIBUTE = r"""\s++[^\s=>]++(?:=(?:"[^"]*+"|'[^']*+'))?+"""


def extract_table_rows(page: Column, css_class: str) -> Column:
    """Return the inner HTML of each body row in tables with `css_class`, in document order."""
    class_list = rf"""["'](?:[^"']*\s)?{re.escape(css_class)}[\s"']"""
    has_class = rf"(?=(?:{_ATTRIBUTE})*?\s++class={class_list})"
    tables = _extract_inner_html(
        regexp_replace(page, _COMMENT_SCRIPT_OR_STYLE, ""), "table", has_class
    )
    bodies = _extract_inner_html(array_join(tables, ""), "tbody")
    return _extract_inner_html(array_join(bodies, ""), "tr")


def cells(row: Column) -> Column:
    """Return the inner HTML of each data cell in a row."""
    return _extract_inner_html(row, "td")


def inner_text(markup: Column) -> Column:
    """Remove tags from `markup`, decode entities and trim surrounding whitespace."""
    text = regexp_replace(markup, f"</?[a-zA-Z]{_TAG_REST}", "")
    # Commons Text ships with Spark. Its HTML 4 entity table lacks &apos;, so replace that first.
    decoded = reflect(
        lit("org.apache.commons.text.StringEscapeUtils"),
        lit("unescapeHtml4"),
        replace(text, lit("&apos;"), lit("'")),
    )
    return strip(when(markup.contains("&"), decoded).otherwise(text))


def _extract_inner_html(markup: Column, tag: str, lookahead: str = "") -> Column:
    pattern = rf"(?s)<{tag}(?=[\s>]){lookahead}{_TAG_REST}(.*?)</{tag}>"
    return regexp_extract_all(markup, lit(pattern), 1)
