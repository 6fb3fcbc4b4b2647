import random
import re
from itertools import combinations
from urllib.parse import urlsplit

from spokehouse.llm import queries
from spokehouse.llm.url_filters import (
    LISTED_RULE_SCHEMA,
    RuleMiner,
    apply_listed_rules,
    apply_mined_rules,
)
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows, read_rows

# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "https://Example.NET/en/a?x=/de/#y",
        "example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    (
        "http://a.b.example.net/en/",
        "a.b.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("x://net/\n", "net", "/\n", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?/", "example.net", "", None, None),
    ("http://planet/", "planet", "/", None, None),
    (
        "http://É.example.com/de/#://org/fr/",
        "É.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    (
        "://" + "a." * 50_000 + "org/fr/x://net/",
        "a." * 50_000 + "org",
        "/fr/x://net/",
        "org/fr/",
        "allow",
    ),
    ("example.net/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def apply_url_rules(spark, rows):
    pages_df = with_conflicting_columns(
        create_metadata_table(spark, rows, "page_id BIGINT, url STRING")
    )
    return apply_listed_rules(
        pages_df,
        create_metadata_table(spark, queries.LISTED_URL_RULES, LISTED_RULE_SCHEMA),
    )


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs, blocking the casino host and paths that contain both "free" and "pills"."""
    rng = random.Random(seed)
    hosts = ["casino", "news", "shop", "wiki"]
    words = ["free", "pills", "maps", "books", "jobs"]
    samples = [(rng.choice(hosts), rng.sample(words, 2)) for _ in range(count)]
    return [
        (
            f"http://{host}.test/{'-'.join(path)}/{seed}x{index}",
            host == "casino" or {"free", "pills"} == set(path),
        )
        for index, (host, path) in enumerate(samples)
    ]


def mine_and_verify_rules(spark, miner: RuleMiner, train_rows: list[tuple[str, bool]]):
    """Mine and return rules, verifying them against a brute-force count of every token subset of every URL."""
    labels_by_itemset = {}
    for url, blocked in train_rows:
        parts = zip(("host", "path", "query"), urlsplit(url)[1:4], strict=True)
        tokens = {
            f"{part}:{word}"
            for part, text in parts
            for word in re.findall(r"\w+", text)
        }
        for itemset in (
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ):
            labels_by_itemset.setdefault(frozenset(itemset), []).append(blocked)
    min_support_count = max(miner.min_support * len(train_rows), miner.min_urls)
    strong_rules = {
        tokens: (sum(labels) / len(train_rows), sum(labels) / len(labels))
        for tokens, labels in labels_by_itemset.items()
        if sum(labels) >= min_support_count
        and sum(labels) / len(labels) >= miner.min_confidence
    }
    expected = [
        (
            sorted(
                tokens,
                key=lambda token: (sum(labels_by_itemset[frozenset([token])]), token),
            ),
            *metrics,
        )
        for tokens, metrics in strong_rules.items()
        if not any(other < tokens for other in strong_rules)
    ]
    rules_df = miner.mine(
        create_metadata_table(spark, train_rows, "url STRING, blocked BOOLEAN")
    )
    assert_rows(rules_df, expected)
    return rules_df


def test_longest_matching_listed_rule_takes_precedence(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)]
    expected = [(page_id, *case) for page_id, case in enumerate(CASES)]
    assert_rows(
        apply_url_rules(spark, [*rows, rows[0], (None, None)]),
        [*expected, (None, *CASES[-1])],
    )


def test_mined_rules_match_brute_force_and_generalise(spark):
    train_rows = generate_labelled_urls(1, 500)
    # A long, frequent URL: the miner must not enumerate its 2 ** 60 token combinations.
    long_url = "http://casino.test/" + "/".join(f"w{index}" for index in range(58))
    edge_cases = [
        (long_url, True),
        (long_url.replace("casino", "wiki"), False),
    ] * 25 + [(None, True), ("a://b", None)]
    rules_df = RuleMiner().mine(
        create_metadata_table(
            spark, train_rows + edge_cases, "url STRING, blocked BOOLEAN"
        )
    )
    labels_by_itemset = {}
    for url, blocked in train_rows:
        tokens = sorted(re.findall(r"\w+", url)[1:])
        for itemset in (
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ):
            labels_by_itemset.setdefault(frozenset(itemset), []).append(blocked)
    strong_rules = {
        tokens
        for tokens, labels in labels_by_itemset.items()
        if sum(labels) >= max(20, 0.9 * len(labels))
    }
    minimal_rules = {
        tokens
        for tokens in strong_rules
        if not any(other < tokens for other in strong_rules)
    }
    assert {
        frozenset(token.partition(":")[2] for token in rule.tokens)
        for rule in rules_df.collect()
    } == minimal_rules
    test_rows = [
        *generate_labelled_urls(2, 100),
        ("http://casino.org/fr/", False),
        (None, False),
    ]
    verdicts_df = apply_mined_rules(
        apply_url_rules(spark, enumerate(url for url, _ in test_rows)), rules_df
    )
    assert_rows(verdicts_df.selectExpr("url", "verdict = 'block'"), test_rows)


def test_mined_rule_combines_tokens_regardless_of_distance(spark):
    # Synthetic URLs with twelve tokens between the two that determine the label.
    format_url = (
        "https://www.{}.example.test/en/news/2024/05/17/a/b/c/item?ref={}".format
    )
    cases = [
        (format_url("shop", "casino"), True),
        (format_url("shop", "mail"), False),
        (format_url("wiki", "casino"), False),
    ]
    rules_df = mine_and_verify_rules(spark, RuleMiner(), cases * 20)
    assert_rows(rules_df.select("tokens"), [(["host:shop", "query:casino"],)])
    test_rows = [("http://shop.test/?casino", True), ("http://shop.test/casino", False)]
    verdicts_df = apply_mined_rules(
        apply_url_rules(spark, enumerate(url for url, _ in test_rows)), rules_df
    )
    assert_rows(verdicts_df.selectExpr("url", "verdict = 'block'"), test_rows)


def test_long_rules_match_brute_force_with_ids_between_tokens(spark):
    # Synthetic URLs, blocked when four specific words co-occur, plus random label noise.
    rng, train_rows = random.Random(3), []
    for index in range(150):
        words = rng.sample("abcdefghi", 7)
        path = [
            *words[:4],
            *(f"{index}x{position}" for position in range(3)),
            *words[4:],
        ]
        train_rows.append(
            (
                f"http://site.test/{'/'.join(path)}",
                set("abcd") <= set(words) or rng.random() < 0.2,
            )
        )
    rules_df = mine_and_verify_rules(spark, RuleMiner(), train_rows)
    assert max(len(rule.tokens) for rule in rules_df.collect()) >= 4


def test_miner_does_not_enumerate_all_subsets_of_nested_paths(spark):
    # Synthetic URLs of every depth up to 60, so no two path segments occur in the same set of URLs.
    paths = ["/".join(f"w{index}" for index in range(depth)) for depth in range(1, 61)]
    cases = [
        ("shop", "casino", True),
        ("shop", "mail", False),
        ("wiki", "casino", False),
    ]
    train_rows = [
        (f"http://{host}.test/{path}?{query}", blocked)
        for path in paths
        for host, query, blocked in cases
    ]
    rules_df = RuleMiner().mine(
        create_metadata_table(spark, train_rows, "url STRING, blocked BOOLEAN")
    )
    assert_rows(rules_df, [(["host:shop", "query:casino"], 1 / 3, 1.0)])


def test_empty_labels_default_to_allow_and_empty_input_returns_no_rows(spark):
    rules_df = RuleMiner().mine(
        create_metadata_table(spark, [], "url STRING, blocked BOOLEAN")
    )
    assert_rows(
        apply_mined_rules(
            apply_url_rules(spark, [(1, "http://casino.test/")]), rules_df
        ).select("verdict"),
        [("allow",)],
    )
    assert_rows(apply_mined_rules(apply_url_rules(spark, []), rules_df), [])


def test_all_sample_pages_are_classified_without_python_udfs(
    spark, sample_data, capsys
):
    verdicts_df = queries.url_verdicts(spark, sample_data)
    expected = [(page["page_id"], True) for page in read_rows(sample_data, "pages")]
    assert_rows(
        verdicts_df.selectExpr("page_id", "verdict IN ('allow', 'block')"), expected
    )
    verdicts_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
