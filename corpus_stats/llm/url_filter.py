"""Allowing or blocking pages by their URL: explicit rules first, then boosted trees on its form.

Parsing, features, training and scoring are all built-in functions. Scoring needs a shuffle only if
the table of block rates is too large to broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from corpus_stats.llm.boosting import (
    Tree,
    quantize_features,
    fit_trees,
    predict_probability,
)
from corpus_stats.llm.corpus import materialize_parquet
from corpus_stats.plans.lookup import LookupTable

ALLOW, BLOCK = "allow", "block"

# An affix's block rate is drawn towards the overall rate as if by this many more URLs. An affix
# with fewer is treated as unseen, since its rate would mostly repeat the labels being learned.
_AFFIX_PRIOR_URLS = 10


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """The trees, the block rate of each known affix, and the rate for all others."""

    trees: list[Tree]
    affixes: LookupTable
    overall_rate: float


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    parts = r"://([^/?#]*)([^?#]*)"
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    host = translate(regexp_extract(url, parts, 1), capitals, capitals.lower())
    return urls.withColumns(
        {"url": url, "host": host, "path": regexp_extract(url, parts, 2)}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """The ``rule`` and ``verdict`` that apply to ``host`` and ``path``. A tie goes to block."""
    chosen = lit(None).cast("struct<rule: string, verdict: string>")
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r[0] != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict!r}")
        fits = concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
            path
        )
        outcome = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        cases.append(when(fits, outcome))
    return coalesce(*cases, chosen)


def _affix_columns() -> dict[str, Column]:
    """The last one, two and three labels of the host; the path's extension and first folders."""
    patterns = {
        "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
        "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
        "site": ("host", r"(?:^|\.)([^.]*+\.[^.]*+\.[^.]*+)\z"),
        "extension": ("path", r"\.([^./]*+)\z"),
        "section": ("path", r"^(/[^/]*+/)"),
        "subsection": ("path", r"^(/[^/]*+/[^/]*+/)"),
    }
    return {
        name: xxhash64(lit(name), regexp_extract(part, pattern, 1))
        for name, (part, pattern) in patterns.items()
    }


def character_entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters, in bits; 0 for an empty text."""

    def add_term(total: Column, character: Column) -> Column:
        share = 1 - try_divide(length(replace(text, character)), length(text))
        return total - coalesce(share * log2(share), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_term)


def lexical_features() -> dict[str, Column]:
    """What the trees see of a row's ``url``, ``host`` and ``path``, besides its affixes."""
    url, host = col("url"), col("host")

    def count(text: Column | str, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "host_depth": count(host, r"[^.]+"),
        "first_label_length": length(substring_index(host, ".", 1)),
        "host_hyphens": count(host, "-"),
        "path_depth": count("path", "[^/]+"),
        "digit_ratio": count(url, "[0-9]") / greatest(length(url), lit(1)),
        "entropy": character_entropy(url),
        "parameters": count(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&;]+"),
    }


def _with_binned_features(
    parsed: DataFrame, affixes: LookupTable, overall_rate: float
) -> DataFrame:
    described = parsed
    for name, affix in _affix_columns().items():
        joined = affixes.join(described.withColumn("affix", affix), "left")
        rate = coalesce("rate", lit(overall_rate)).alias(name)
        described = joined.select(*described.columns, rate)
    features = [*lexical_features().values(), *map(col, _affix_columns())]
    return described.select(
        *parsed.columns, quantize_features(features).alias("levels")
    )


def train_url_model(
    labelled: DataFrame, trees: int = 12, depth: int = 3, learning_rate: float = 0.5
) -> UrlModel:
    """Learn from every ``url`` whose boolean ``blocked`` is not null. Repeated rows each count."""
    examples = labelled.select("url", col("blocked").alias("label")).dropna(
        subset="label"
    )
    examples = materialize_parquet(_parse_urls(examples), "labelled-urls")
    overall_rate = examples.agg(avg(col("label").cast("int"))).first()[0] or 0.0
    urls = F.count("*")
    rate = (count_if("label") + _AFFIX_PRIOR_URLS * overall_rate) / (
        urls + _AFFIX_PRIOR_URLS
    )
    statistics = (
        examples.select(
            "label", explode(array(*_affix_columns().values())).alias("affix")
        )
        .groupBy("affix")
        .agg(urls.alias("urls"), rate.alias("rate"))
        .filter(col("urls") >= _AFFIX_PRIOR_URLS)
    )
    affixes = LookupTable(statistics, "affix", frequency="urls")
    rows = _with_binned_features(examples, affixes, overall_rate).select(
        "levels", "label"
    )
    fitted = fit_trees(
        materialize_parquet(rows, "url-features"), trees, depth, learning_rate
    )
    return UrlModel(fitted, affixes, overall_rate)


def validate_url_model(
    labelled: DataFrame, folds: int = 4, **options: float
) -> DataFrame:
    """How well trees learn these labels: train without one of ``folds`` parts, and judge that part.

    Gives, per value of ``blocked`` in it, the held-out ``urls``, how many are ``right`` and the
    ``accuracy``. URLs are dealt by their hash, so copies of one never stand on both sides.
    """
    examples = labelled.select("url", "blocked").dropna(subset="blocked")
    held_out = pmod(xxhash64("url"), lit(folds)) == 0
    model = train_url_model(examples.filter(~held_out), **options)
    scored = _with_binned_features(
        _parse_urls(examples.filter(held_out)), model.affixes, model.overall_rate
    )
    right = count_if((predict_probability(model.trees) > 0.5) == col("blocked"))
    tallies = scored.groupBy("blocked").agg(
        F.count("*").alias("urls"), right.alias("right")
    )
    return tallies.withColumn("accuracy", col("right") / col("urls"))


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``url`` and ``blocked`` for training: the verdict of the rules, or null where none fits."""
    blocked = _longest_matching_rule(rules)["verdict"] == BLOCK
    return _parse_urls(pages.select("url")).select("url", blocked.alias("blocked"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Per row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host follows the first ``://`` and has A to Z in lower case; the path ends at ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. The longest fitting rule decides.
    Without one, ``rule`` is null and the page is blocked if its probability exceeds ``threshold``,
    so a model trained on nothing allows it. Null and repeated ids pass through.
    """
    parsed = _parse_urls(pages.select("page_id", "url"))
    scored = _with_binned_features(
        parsed, model.affixes, model.overall_rate
    ).withColumns(
        {
            "ruled": _longest_matching_rule(rules),
            "block_probability": predict_probability(model.trees),
        }
    )
    learned = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruled.verdict", learned).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruled.rule", verdict, "block_probability"
    )
