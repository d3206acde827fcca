"""Tests comparing URL rule matching with a brute-force reference."""

import random
import re

import pytest

from casetally.llm.urls import apply_url_rules
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

RULES_SCHEMA = "action STRING, host STRING, path STRING"


def expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), action, domain + path_prefix)
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes, broadcast_limit", [(4, "10m"), (1, -1)])
def test_verdicts_match_brute_force(spark, prefix_bytes, broadcast_limit):
    rng = random.Random(prefix_bytes)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é", "org"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("x1/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(400)
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/1'])}"
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a.org/x",
        "://",
        "x://A.ORG",
        "x://É.org/",
        "x://a:80/x",
        "x://.a./",
    ] * 2
    urls += ["x://a?u=http://b/x", "x://" + "a." * 5_000 + "org/" + "x" * 50_000]
    pages = make_df(spark, "url STRING", [(url,) for url in urls])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = apply_url_rules(
            pages, make_df(spark, RULES_SCHEMA, rules), prefix_bytes=prefix_bytes
        ).collect()
    assert_same_rows(actual, [expected_verdict(url, rules) for url in urls])


def test_handles_edge_case_rules_and_conflicting_columns(spark):
    pages = make_df(
        spark, "url STRING, Host INT, page INT, address INT", [("x://a.org/p", 1, 2, 3)]
    )
    invalid_rules = [
        (None, "a.org", "/p"),
        ("deny", "a.org", "/p"),
        ("allow", None, "/p"),
    ]
    for rules, expected in [
        (invalid_rules, (None, "block")),
        ([*invalid_rules, *[("allow", "ORG", None)] * 2], ("org/", "allow")),
    ]:
        result = apply_url_rules(
            pages, make_df(spark, RULES_SCHEMA, rules), default="block"
        )
        assert collect_sorted_rows(result) == [
            ("x://a.org/p", 2, 3, "a.org", "/p", *expected)
        ]
