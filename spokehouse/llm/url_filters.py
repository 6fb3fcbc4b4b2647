"""URL filtering with allow/block lists and association rules mined from labelled URLs. Uses no Python UDFs.

Both rule types are matched through an inverted index: listed rules are keyed by host and mined rules by
their rarest token. Each URL is therefore checked only against rules whose key it contains.
"""

import string
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    expr,
    forall,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from spokehouse.operators.lookups import Lookup
from spokehouse.sources.scratch import advance_staged_state, stage, stage_result

ALLOW, BLOCK = "allow", "block"
LISTED_RULE_SCHEMA = "verdict STRING, host STRING, path STRING"
MINED_RULE_SCHEMA = "tokens ARRAY<STRING>, support DOUBLE, confidence DOUBLE"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if no ``://``."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct host, path and query tokens, each prefixed with its component, e.g. ``host:casino``."""

    def tokenize_part(part: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _with_matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode ``tokens`` and add ``matches``, the rules indexed under each token that match the URL."""
    index = rules.groupBy(col("tokens")[0].alias("token")).agg(
        collect_list(struct("*")).alias("filed")
    )
    candidates = Lookup(index, ["token"]).attach(
        df.withColumn("token", explode_outer("tokens"))
    )
    matches = F.filter(
        "filed",
        lambda rule: forall(rule.tokens, lambda token: array_contains("tokens", token)),
    )
    return candidates.withColumn("matches", matches).drop("token", "filed")


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the blocked (``hits``) and allowed (``misses``) URL counts per key."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("hits", "misses"))
    )


def _join_weak_itemsets(
    df: DataFrame, weak: Lookup, join_key: str = "tokens"
) -> DataFrame:
    """Keep rows whose itemset is weak (frequent but not confident), adding ``weak_hits`` and ``weak_misses``."""
    return weak.attach(df, [join_key], prefix="weak_").where(
        col("weak_hits").isNotNull()
    )


def _initial_baskets(singletons: DataFrame, weak: Lookup) -> DataFrame:
    """Represent each URL as an empty itemset (``tokens``) and its candidate extensions (``rest``), rarest first."""
    rarest_first = sort_array(collect_list(struct("weak_hits", "token"))).token
    baskets = (
        _join_weak_itemsets(singletons, weak)
        .groupBy("url_id", "hits", "misses")
        .agg(rarest_first.alias("rest"))
    )
    return _sum_label_counts(baskets, "rest").withColumn(
        "tokens", array().cast("array<string>")
    )


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Emit one row per token in ``rest``, appending it to the itemset and keeping only later tokens in ``rest``."""
    return baskets.select("*", posexplode("rest").alias("place", "token")).select(
        array_append("tokens", col("token")).alias("tokens"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "hits",
        "misses",
    )


def _conditional_baskets(baskets: DataFrame, weak: Lookup) -> DataFrame:
    """Extend each basket's itemset by one token, keep the weak itemsets and aggregate identical baskets."""
    return _sum_label_counts(
        _join_weak_itemsets(_extend_itemsets(baskets), weak), "tokens", "rest"
    )


def _filter_irreducible_itemsets(itemsets: DataFrame, weak: Lookup) -> DataFrame:
    """Keep itemsets for which every subset with one token removed is weak and matches more allowed URLs."""
    subsets = itemsets.withColumn(
        "part",
        explode(transform("tokens", lambda token: array_remove("tokens", token))),
    )
    broader_subsets = _join_weak_itemsets(subsets, weak, "part").where(
        col("weak_misses") > col("misses")
    )
    return (
        broader_subsets.groupBy(itemsets.columns)
        .count()
        .where(col("count") == size("tokens"))
        .drop("count")
    )


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules: itemsets of URL tokens that predict blocking.

    A rule must match at least ``min_urls`` blocked URLs, making up at least ``min_support`` of all labelled
    URLs, and at least ``min_confidence`` of the labelled URLs it matches must be blocked. Supersets of
    another rule are dropped.

    Itemsets grow one token at a time over untruncated URLs until no candidates remain. Enumerating all frequent
    itemsets would generate every subset of a long, common URL, so an itemset is not extended once no new rule
    can contain it: if it is infrequent, is already a rule, or has a token that excludes no allowed URL. In
    the last case, any superset is at least as confident without that token.
    """

    min_support: float = 0.001
    min_confidence: float = 0.9
    min_urls: int = 20

    def mine(self, labelled_urls: DataFrame) -> DataFrame:
        """Mine rules from ``url`` and boolean ``blocked``: ``tokens`` (rarest first), ``support`` and ``confidence``.

        Rows with a null in either column are ignored, duplicate rows all count, and empty input produces no rules.
        """
        return stage_result(
            labelled_urls.sparkSession,
            lambda: self._rules(labelled_urls.select("url", "blocked").dropna()),
        )

    def _rules(self, labelled_urls: DataFrame) -> DataFrame:
        blocked = col("blocked").cast("long")
        url_id = monotonically_increasing_id()
        columns = {
            "url_id": url_id,
            "tokens": tokenize_url(col("url")),
            "hits": blocked,
            "misses": 1 - blocked,
        }
        urls = stage(labelled_urls.withColumns(columns).select(*columns))
        num_urls = urls.count()
        is_frequent = col("hits") >= max(self.min_support * num_urls, self.min_urls, 1)
        confidence = col("hits") / (col("hits") + col("misses"))
        is_confident = confidence >= self.min_confidence

        singletons = urls.withColumn("token", explode("tokens")).withColumn(
            "tokens", array("token")
        )
        all_itemsets = itemsets = stage(
            _sum_label_counts(singletons, "tokens").where(is_frequent)
        )
        baskets = None
        while not itemsets.where(~is_confident).isEmpty():
            weak = Lookup(itemsets.where(~is_confident), ["tokens"])
            extend = partial(_conditional_baskets, weak=weak)
            baskets = (
                stage(extend(_initial_baskets(singletons, weak)))
                if baskets is None
                else advance_staged_state(baskets, extend)
            )
            itemsets = stage(
                _filter_irreducible_itemsets(
                    _sum_label_counts(_extend_itemsets(baskets), "tokens").where(
                        is_frequent
                    ),
                    weak,
                )
            )
            all_itemsets = all_itemsets.unionByName(itemsets)
        support = col("hits") / max(num_urls, 1)
        return all_itemsets.where(is_confident).select(
            "tokens", support.alias("support"), confidence.alias("confidence")
        )


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host`` and ``path``, with any matching ``rule`` and its ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match
    wins; ties go to the longer host, then to the block rule. A null URL has an empty host and path.
    Rows are deduplicated by id and URL, including nulls; other columns are ignored.
    """
    rules = stage(listed_rules.select("verdict", "host", "path").dropna())
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name), length("host"), "verdict", "path", rule_name.alias("name")
    )
    index = Lookup(
        rules.groupBy(col("host").alias("domain")).agg(
            collect_list(ranked_rule).alias("filed")
        ),
        ["domain"],
    )
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    best_match = F.max(
        array_max(F.filter("filed", lambda rule: col("path").startswith(rule.path)))
    )
    candidates = index.attach(parsed.withColumn("domain", explode(domains)))
    page_matches = candidates.groupBy(parsed.columns).agg(best_match.alias("best"))
    return page_matches.select(
        *parsed.columns, col("best.name").alias("rule"), "best.verdict"
    )


def apply_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Classify pages with no verdict from ``apply_listed_rules``: block if a mined rule matches, otherwise allow.

    Adds the highest-confidence match as ``mined_rule`` with its ``confidence``; both are null if none applied.
    """
    unclassified = pages.where(col("verdict").isNull()).withColumn(
        "tokens", tokenize_url(col("url"))
    )
    ranked_matches = expr(
        "transform(matches, r -> struct(r.confidence AS confidence, array_join(r.tokens, ' ') AS name))"
    )
    classified = (
        _with_matches(unclassified, mined_rules)
        .groupBy(pages.columns)
        .agg(F.max(array_max(ranked_matches)).alias("best"))
        .withColumn("verdict", when(col("best").isNull(), ALLOW).otherwise(BLOCK))
        .select(*pages.columns, col("best.name").alias("mined_rule"), "best.confidence")
    )
    return classified.unionByName(
        pages.where(col("verdict").isNotNull()), allowMissingColumns=True
    )
