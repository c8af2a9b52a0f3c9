"""Track quote state across lines of semicolon-separated text.

Each rule takes whether a line starts inside quotes and returns whether it ends inside quotes.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Quoting = Callable[[bool, str], bool]

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = re.compile(
    rf'(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^;]*+;)*+{_OPEN_QUOTED_FIELD}'
)


def at_field_start(inside: bool, line: str) -> bool:
    """Return whether the line ends inside quotes, where a quote opens only at a field's start.

    Any other quote character outside a quoted field is literal text.
    """
    if '"' not in line:
        return inside
    return _ENDS_IN_QUOTES.fullmatch('"' + line if inside else line) is not None


def anywhere(inside: bool, line: str) -> bool:
    """Return whether the line ends inside quotes, where every quote toggles the state.

    This is the format that the feeds deliver.
    """
    return inside != line.count('"') % 2
