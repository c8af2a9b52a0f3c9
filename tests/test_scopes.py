"""Test joining locations to a scope table of LIKE patterns."""

from fnmatch import fnmatchcase
from itertools import product

from quayside.plans.reports.scopes import join_scope_table


def fits(value, pattern):
    if pattern is None or value is None:
        return pattern is None
    return fnmatchcase(
        value.lower(), pattern.lower().replace("%", "*").replace("_", "?")
    )


def test_scope_join_returns_each_matching_pair_once(spark):
    locations = list(
        enumerate(product(["CE", "pe", "", None], ["Nordeste", "SUL", "É\\", "", None]))
    )
    state_patterns = ["ce", "C_", "_E", "%", "__", "", None]
    scopes = list(
        enumerate(product(state_patterns, ["nor%", "%ESTE", "%u%", "é\\", "", None]))
    )
    joined = join_scope_table(
        spark.createDataFrame(
            [(n, *loc) for n, loc in locations], ["place", "sguf", "regiao_geografica"]
        ),
        spark.createDataFrame(
            [(n, *s) for n, s in scopes], ["scope", "sguf_like", "regiao_like"]
        ),
    )
    assert sorted(map(tuple, joined.select("place", "scope").collect())) == [
        (location_id, scope_id)
        for (location_id, values), (scope_id, patterns) in product(locations, scopes)
        if all(map(fits, values, patterns))
    ]
