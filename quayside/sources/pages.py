"""Extract links from HTML pages, tolerating mixed case, any quoting style and unclosed tags."""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from html.entities import html5

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These patterns behave the same in the Java and Python regex engines.
_NAME_END = r"(?![^\s/>])"
_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_UNQUOTE_PATTERN = r"""\A[^=]*+=?\s*+(?:"(.*)"|'(.*)'|(.*))"""

# Comments, declarations, scripts and styles, whose content is not parsed for tags.
_IGNORED_MARKUP = (
    r"<!--.*?(?:-->|$)|<[!?][^>]*+"
    rf"|<script{_NAME_END}.*?(?:</script{_NAME_END}|$)"
    rf"|<style{_NAME_END}.*?(?:</style{_NAME_END}|$)"
)

# HTML void elements, and elements that implicitly close an open paragraph or table section.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "article div footer form h1 h2 h3 h4 h5 h6 nav ol p section table ul".split()
)
_TABLE_SECTION_TAGS = frozenset("thead tbody tfoot".split())


def _first_attribute_pattern(name: str) -> str:
    """Build a regex that skips to the first attribute called ``name`` and captures it with its value."""
    start = rf"[\s/]*+{name}(?![^\s/>=])"
    return rf"(?:(?!{start}){_ATTRIBUTE})*+({start}{_VALUE})"


def decode_attribute(value: str) -> str:
    """Decode character references in an attribute value as a browser does.

    A named reference without a semicolon is left unchanged before ``=``, a letter or a digit, so
    the query string ``?ano=2018&regiao=NE`` keeps its second parameter.
    """

    def decode(reference: re.Match) -> str:
        is_literal = reference[1] and reference[1] not in html5
        return reference[0] if is_literal else html.unescape(reference[0])

    return re.sub(r"&(?:#\w+;?|([A-Za-z0-9]+[;=]?))", decode, value)


def _decode_entities(text: Column) -> Column:
    @pandas_udf("string")
    def decode_entities(texts: pd.Series) -> pd.Series:
        return texts.map(decode_attribute, na_action="ignore")

    return coalesce(decode_entities(when(text.contains("&"), text)), text)


def explode_links(
    pages: DataFrame, hrefs: Column | str, keep: Sequence[str]
) -> DataFrame:
    """Explode ``hrefs`` into one row per link, with its ``href`` and a 1-based ``link_no``."""
    links = pages.select(*keep, posexplode(hrefs).alias("link_no", "href"))
    return links.withColumn("link_no", col("link_no") + 1)


def all_links(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Extract every anchor href from each page's ``html``, in document order.

    Pages are parsed in the JVM; only hrefs that may contain an entity are sent to the Python UDF.
    """
    anchor_pattern = rf"<a{_NAME_END}{_first_attribute_pattern('href')}{_ATTRIBUTES}>"
    markup_pattern = rf"(?is)(?=<)(?:{anchor_pattern}|{_IGNORED_MARKUP}|<[a-z][^\s/>]*+{_ATTRIBUTES})"
    attributes = array_remove(regexp_extract_all("html", lit(markup_pattern), 1), "")
    value = regexp_replace("href", f"(?s){_UNQUOTE_PATTERN}", "$1$2$3")
    return explode_links(pages, attributes, keep).withColumn(
        "href", _decode_entities(value)
    )


def _get_attribute(attributes: str, name: str) -> str | None:
    match = re.match(f"(?ais){_first_attribute_pattern(name)}", attributes)
    return match and decode_attribute(
        "".join(re.match(f"(?as){_UNQUOTE_PATTERN}", match[1]).groups(""))
    )


def _iter_hrefs_under(page: str, element_id: str, path: Sequence[str]) -> Iterator[str]:
    # Track the open elements and how many selector steps (the ID, then the path) match at each.
    tag_stack = [""]
    step_stack = [0]
    open_counts = Counter()

    def pop_tag() -> None:
        open_counts[tag_stack.pop()] -= 1
        step_stack.pop()

    def close_tag(tag: str, keep_open: bool = False) -> None:
        if open_counts[tag]:
            while tag_stack[-1] != tag:
                pop_tag()
            if not keep_open:
                pop_tag()

    markup_pattern = (
        rf"(?ais){_IGNORED_MARKUP}|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(>?)"
    )
    for slash, name, attributes, closing_bracket in re.findall(markup_pattern, page):
        tag = name.lower()
        if slash:
            close_tag(tag)
        if slash or not closing_bracket:
            continue
        if tag in _TABLE_SECTION_TAGS:
            close_tag("table", keep_open=True)
        elif tag in _BLOCK_TAGS and tag_stack[-1] == "p":
            close_tag("p")
        step = step_stack[-1]
        if step > len(path):
            if tag == "a" and (href := _get_attribute(attributes, "href")) is not None:
                yield href
        elif step and tag == path[step - 1]:
            step += 1
        else:
            step = int(
                element_id in attributes
                and _get_attribute(attributes, "id") == element_id
            )
        if tag not in _VOID_TAGS:
            tag_stack.append(tag)
            step_stack.append(step)
            open_counts[tag] += 1


def extract_hrefs_under(
    page: Column, element_id: str, path: Sequence[str] = ()
) -> Column:
    """Extract hrefs at any depth below ``#element_id > path[0] > path[1] ...``, in document order.

    Uses a pandas UDF because tracking nesting requires a stack, which no built-in function offers.
    """

    @pandas_udf("array<string>")
    def find_hrefs(pages: pd.Series) -> pd.Series:
        return pages.map(
            lambda text: list(_iter_hrefs_under(text or "", element_id, path))
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and parse twice.
    return find_hrefs.asNondeterministic()(page)
