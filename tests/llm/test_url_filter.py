"""Test URL rules on explicit cases and boosted trees on held-out data. All URLs are synthetic."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpus_stats.llm import queries
from corpus_stats.llm.boosting import fit_trees, predict_probability
from corpus_stats.llm.corpus import read_input
from corpus_stats.llm.url_filter import (
    UrlRule,
    character_entropy,
    classify_urls,
    label_by_rules,
    train_url_model,
    validate_url_model,
)
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)
from tests.llm.corpora import sort_rows, random_words, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "page_id BIGINT, url STRING"))


def make_examples_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "url STRING, blocked BOOLEAN"))


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(make_examples_df(spark, [("http://a.test/", None)]))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    long_path = "/es/" + "a." * 100_000
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://a.com?x=/y": ("a.com", "", None, "allow"),
        "http://EXAMPLE.com/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://É.NET/fr/\n#://b": ("É.net", "/fr/\n", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://planet/es/": ("planet", "/es/", None, "allow"),
        f"://net{long_path}": ("net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, "http://a.com/x"), (None, None)]
    classified_df = classify_urls(
        make_pages_df(spark, rows), queries.SITE_RULES, untrained
    )
    assert collect_sorted_rows(classified_df) == sort_rows(
        (n, *cases[url], 0.5) for n, url in rows
    )
    assert classify_urls(
        make_pages_df(spark, []), queries.SITE_RULES, untrained
    ).isEmpty()


def test_conflicting_rules_resolve_to_block(spark, untrained):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "a.test")]
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.test/")]), rules, untrained
    )
    assert classified_df.first().verdict == "block"


def test_character_entropy(spark):
    texts_df = make_df(spark, [("",), ("aaa",), ("ab😀😀",)], "text STRING")
    actual = collect_by_key(texts_df.select("text", character_entropy(col("text"))))
    assert actual == {"": (0.0,), "aaa": (0.0,), "ab😀😀": (1.5,)}


def test_single_stump_leaf_values_match_newton_step(spark):
    rows = [([5, 1], False)] * 8 + [([5, 2], True)] * 8
    examples_df = make_df(spark, rows, "levels ARRAY<INT>, label BOOLEAN")
    prior, stump = model = fit_trees(examples_df, trees=1, depth=2, learning_rate=0.75)
    assert prior.values == {1: 0.0} and stump.splits == {1: (1, 1)}
    assert (stump.values[2], stump.values[3]) == (-1.0, 1.0)
    probabilities_df = examples_df.select(
        F.round(predict_probability(model), 3)
    ).distinct()
    assert collect_sorted_rows(probabilities_df) == [(0.269,), (0.731,)]


def test_model_classifies_unseen_hosts_by_url_structure_and_suffix(
    spark, without_broadcasts
):
    rng = random.Random(1)

    def generate_example():
        host, *words = random_words(rng, 8)
        tracking_params = "&".join(f"{word}=1" for word in words[:4])
        return rng.choice(
            [
                (f"http://{host}.test/{'/'.join(words[: rng.randint(1, 4)])}", False),
                (f"http://{host}.test/{words[0]}?{words[1]}={words[2]}", False),
                (f"http://{host}.test/{words[0]}?{tracking_params}", True),
                (f"http://{host}.test/{'/'.join(words)}", True),
                (f"http://{host}.test/{rng.getrandbits(50)}", True),
                (f"http://{host}.invalid/{words[0]}", True),
            ]
        )

    training_rows = (generate_example() for _ in range(900))
    noisy_rows = [(url, label != (rng.random() < 0.05)) for url, label in training_rows]
    model = train_url_model(
        make_examples_df(spark, [*noisy_rows, (None, True)]), trees=6
    )
    urls, labels = zip(*(generate_example() for _ in range(300)))
    classified_df = classify_urls(make_pages_df(spark, enumerate(urls)), [], model)
    assert (
        sum(
            (row.verdict == "block") == labels[row.page_id]
            for row in classified_df.collect()
        )
        >= 291
    )
    assert "Python" not in get_physical_plan(classified_df)


@pytest.fixture(scope="module")
def pages_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


def test_held_out_accuracy_per_class_on_rule_labelled_pages(spark, pages_dir):
    labelled_df = label_by_rules(
        read_input(spark, pages_dir, "pages"), queries.SITE_RULES
    )
    metrics = validate_url_model(labelled_df).collect()
    assert len(metrics) == 2 and all(
        row.urls > 50 and row.accuracy >= 0.95 for row in metrics
    )


def reference_url_rule_match(url):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(site + path_prefix), site + path_prefix, verdict)
        for verdict, site, path_prefix in queries.SITE_RULES
        if (host == site or host.endswith(f".{site}")) and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_url_verdicts_match_reference_on_generated_pages(spark, pages_dir):
    results_by_page = collect_by_key(queries.url_verdicts(spark, pages_dir))
    verdict_pairs = set()
    for page in read_table_rows(pages_dir, "pages"):
        *actual, block_probability = results_by_page.pop(page["page_id"])
        host, path, rule, rule_verdict = reference_url_rule_match(page["url"])
        model_verdict = "block" if block_probability > 0.5 else "allow"
        assert actual == [host, path, rule, rule_verdict or model_verdict]
        verdict_pairs.add((rule_verdict, model_verdict))
    assert verdict_pairs == {
        ("allow", "allow"),
        ("block", "block"),
        (None, "allow"),
        (None, "block"),
    }
    assert not results_by_page
