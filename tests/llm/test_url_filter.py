"""Tests for the hashed URL rule index against brute-force rule matching. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starledger.llm.url_filter import RuleShard, build_rule_index, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, create_dataframe


def rules(spark, rows):
    return create_dataframe(spark, "host string, path string, verdict string", rows)


def pages(spark, urls):
    return create_dataframe(spark, "url string", [(url,) for url in urls])


def test_verdicts_match_brute_force(spark):
    rng = random.Random(1)

    def generate_address() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4))
        path = "/" + "".join(rng.choices("a/.é", k=rng.randrange(5)))
        return ".".join(labels), path if rng.randrange(9) else ""

    verdict_by_rule = {
        generate_address(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    addresses = [generate_address() for _ in range(2_000)]
    expected = []
    for host, path in addresses:
        matching_rules = [
            rule
            for rule in verdict_by_rule
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule).encode()), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                verdict_by_rule.get(longest_match, "block"),
            )
        )
    index = build_rule_index(
        rules(spark, [(*rule, verdict) for rule, verdict in verdict_by_rule.items()]),
        shard_bytes=400,
    )
    result = classify_urls(
        pages(spark, [f"https://{host}{path}" for host, path in addresses]),
        index,
        default="block",
    )
    assert_rows_equal(result.drop("url"), expected)
    assert len(index.files) > 8 and "Exchange" not in get_executed_plan(result)


def test_hash_collision_is_resolved_by_stored_text(tmp_path):
    encoded = RuleShard.encode(
        0, np.array([5, 5, 5]), pa.array(["aa/", "b/", "cc/"]), np.ones(3, bool)
    )
    (tmp_path / "shard").write_bytes(encoded)
    shard = RuleShard(str(tmp_path / "shard"))
    query_bytes = np.frombuffer(b"cc/dd/aa/aa/", np.uint8)
    assert shard.find(
        np.array([5, 5, 5, 6]), query_bytes, np.arange(0, 12, 3), np.full(4, 3)
    ).tolist() == [2, -1, 0, -1]
    assert isinstance(shard.keys, np.memmap)


def test_handles_edge_case_urls_and_rules(spark):
    valid_rules = [
        ("BAD.test", None, "block"),
        ("ok.test", "/", "allow"),
        ("ok.test", "/", "block"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("x.tes", "t", "block"),
        ("x.test", "/", None),
    ]
    long_host = "a." * 50_000 + "ok.test"
    long_path = "/\n" + "p" * 50_000
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "bad.test/": ("", "", None),
        "ftp://É.Bad.Test?x=/y": ("É.bad.test", "", "bad.test"),
        "://notbad.test/A#b?c": ("notbad.test", "/A", None),
        "http://bad.test:80/": ("bad.test:80", "/", None),
        "http://ok.test": ("ok.test", "", None),
        "http://x.test/r/http://bad.test": ("x.test", "/r/http://bad.test", None),
        f"http://{long_host}{long_path}": (long_host, long_path, "ok.test/"),
    }
    urls_df = with_conflicting_columns(pages(spark, [*cases, *cases]), "Host", "rule")
    result = classify_urls(
        urls_df, build_rule_index(rules(spark, valid_rules + invalid_rules))
    )
    expected = [
        (url, *parts, "block" if parts[2] else "allow") for url, parts in cases.items()
    ]
    assert_rows_equal(
        result.select("url", "host", "path", "rule", "verdict"), expected * 2
    )


def test_handles_empty_input_and_enforces_index_size_limit(spark):
    empty_index = build_rule_index(rules(spark, []))
    assert_rows_equal(
        classify_urls(pages(spark, ["http://a.test/"]), empty_index).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )
    assert classify_urls(pages(spark, []), empty_index).collect() == []
    with pytest.raises(ValueError, match="limit"):
        build_rule_index(rules(spark, [("a.test", "/", "block")]), max_index_bytes=10)
