"""URL filtering: explicit rules first, and gradient-boosted trees on lexical features for all other URLs.

Features, suffix statistics, rules and trees are all evaluated by built-in functions.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tramline.llm.arrays import let
from tramline.llm.boosting import BoostingConfig, fit_log_odds
from tramline.llm.corpus import broadcast_if_small
from tramline.sources.scratch import materialize, materialize_with_count

ALLOW, BLOCK = "allow", "block"

# Words in host names that mark advertising, gambling, drug and adult sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# The suffixes that statistics are kept for: the host's last label and last two, and the extension of the path.
_SUFFIX_EXPRESSIONS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1))",
}
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    suffix_statistics: DataFrame
    # SQL over the features for the log-odds that a URL should be blocked.
    log_odds: str


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Weak labels for a crawl that has none: ``url``, and ``blocked`` if one of the words stands in its host."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    return _with_url_parts(pages.select("url")).select(
        "url", col("host").rlike(pattern).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Learn from ``url`` and the boolean ``blocked``. Rows with a null are left out, and repeated rows count once.

    The suffix statistics cover all rows; the trees are fitted on ``boosting.max_training_rows`` of them. A model
    without any labels blocks nothing.
    """
    examples = (
        labelled.select("url", col("blocked").cast("boolean").alias("label"))
        .dropna()
        .distinct()
    )
    examples = materialize(_with_url_parts(examples), "labelled-urls")
    statistics = _compute_suffix_statistics(examples)
    described, features = _with_features(examples, statistics)
    return UrlModel(statistics, fit_log_odds(described, features, "url", boosting))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    The host follows the first ``://`` and has A to Z lower-cased; the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Of the rules that fit, the longest decides, and of equally long
    ones a block. Without a rule, a URL is blocked if its score exceeds ``threshold``; a null URL is scored as an
    empty one. Each row stands alone, so null ids and repeated rows are passed on.
    """
    described, _ = _with_features(
        _with_url_parts(pages.select("page_id", "url")), model.suffix_statistics
    )
    scored = described.select(
        "page_id",
        "host",
        "path",
        _first_matching_rule(rules).alias("rule"),
        expr(f"1 / (1 + exp(-({model.log_odds})))").alias("block_score"),
    )
    verdict = coalesce(
        "rule.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "block_score",
    )


def entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters in bits, from the lengths of their runs once they are sorted."""

    def of_sorted(characters: Column) -> Column:
        ends = transform(
            characters, lambda x, i: when(~x.eqNullSafe(get(characters, i + 1)), i + 1)
        )
        runs = let(
            F.filter(ends, lambda end: end.isNotNull()),
            lambda ends: transform(
                ends, lambda end, i: end - nvl(get(ends, i - 1), lit(0))
            ),
        )
        shares = transform(runs, lambda run: run / size(characters))
        return aggregate(
            shares, lit(0.0), lambda total, share: total - share * log2(share)
        )

    return let(sort_array(split(text, "")), of_sorted)


def _with_url_parts(rows: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return rows.withColumns({"url": url, "host": host, "path": path, "query": query})


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted = concat(lit("."), "host")
    fitting = [
        when(
            dotted.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))


def _compute_suffix_statistics(examples: DataFrame) -> DataFrame:
    """Per suffix and fold of hosts, the labelled hosts of all *other* folds, so that no URL sees its own label."""
    suffixes = examples.select(
        "host",
        "label",
        explode(array(*map(_suffix_hash, _SUFFIX_EXPRESSIONS))).alias("suffix"),
    )
    hosts = suffixes.groupBy("suffix", "host").agg(
        avg(col("label").cast("double")).alias("blocked")
    )
    elsewhere = hosts.withColumn("fold", explode(sequence(lit(0), lit(_NUM_FOLDS - 1))))
    totals = (
        elsewhere.where(col("fold") != _fold_id())
        .groupBy("suffix", "fold")
        .agg(F.count("*").alias("hosts"), F.round(F.sum("blocked"), 6).alias("blocked"))
    )
    return broadcast_if_small(
        *materialize_with_count(totals, "suffix-statistics"), row_bytes=64
    )


def _suffix_hash(kind: str) -> Column:
    return xxhash64(lit(kind), expr(_SUFFIX_EXPRESSIONS[kind]))


def _fold_id() -> Column:
    return pmod(F.hash("host"), lit(_NUM_FOLDS))


def _with_features(
    rows: DataFrame, statistics: DataFrame
) -> tuple[DataFrame, list[str]]:
    def count(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def ratio(part: str, pattern: str) -> Column:
        return count(part, pattern) / greatest(length(part), lit(1))

    given = rows.columns
    rows = rows.withColumns(
        {
            **{
                f"{part}_length": length(part)
                for part in ("url", "host", "path", "query")
            },
            **{f"{part}_digit_ratio": ratio(part, "[0-9]") for part in ("url", "host")},
            **{f"{part}_entropy": entropy(col(part)) for part in ("url", "host")},
            "host_depth": count("host", "[^.]+"),
            "host_hyphens": count("host", "-"),
            "path_depth": count("path", "[^/]+"),
            "parameters": count("query", "[^&;]+"),
            "escapes": count("url", "%[0-9A-Fa-f]{2}"),
        }
    )
    hosts = coalesce("hosts", lit(0))
    blocked = coalesce("blocked", lit(0))
    for kind in _SUFFIX_EXPRESSIONS:
        rows = (
            rows.join(
                statistics,
                (_suffix_hash(kind) == col("suffix")) & (_fold_id() == col("fold")),
                "left",
            )
            .withColumns(
                {f"{kind}_hosts": hosts, f"{kind}_blocked": (blocked + 1) / (hosts + 2)}
            )
            .drop(*statistics.columns)
        )
    return rows, [name for name in rows.columns if name not in given]
