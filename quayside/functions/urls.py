"""URL and file name helpers that follow the publishers' conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, ltrim, substring_index


def without_leading_dots(href: Column) -> Column:
    """Strip all leading dots, so ``../../a`` becomes ``/../a``."""
    return ltrim(href, lit("."))


def build_link_url(base_url: Column, href: Column) -> Column:
    """Append a link to a publisher's base URL. This is concatenation, not URL resolution."""
    return concat(base_url, without_leading_dots(href))


def last_segment(url: Column) -> Column:
    """Return a URL's download file name: the text after its last slash, including any query."""
    return substring_index(url, "/", -1)


def is_archive_name(file_name: Column) -> Column:
    """Check whether the name contains ``.zip`` (case-sensitive), so ``a.zip?v=2`` also matches."""
    return file_name.contains(".zip")


def yearly_file_name(year: Column, dataset: Column, extension: str) -> Column:
    """A yearly file's name, such as ``2018Carga.txt``."""
    return concat(year.cast("string"), dataset, lit(extension))
