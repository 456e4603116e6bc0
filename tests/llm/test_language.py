"""Tests for language identification signals and their combination. All pages are synthetic."""

import random

import numpy as np
import pytest

from cohortmill.llm import language, queries
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    read_table_rows,
    table,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (0, generate_text(rng, 5000, lang), f"{lang.upper()}-x") for lang in SYLLABLES
    ]
    rows += [(1, text, None) for text in EDGE_CASE_TEXTS] + [
        (None, None, "en"),
        (2, "zzz", ""),
    ]
    return language.fit_text_model(table(spark, "documents", rows))


@pytest.fixture
def identify(spark, model):
    def identify_pages(pages):
        rows = [(page_id, *page) for page_id, page in enumerate(pages)]
        evidence_df = language.page_evidence(table(spark, "pages", rows))
        return sorted(
            language.identify_languages(evidence_df, model, "page_id").collect()
        )

    return identify_pages


def test_text_model_is_accurate_on_sample_pages_and_documents(spark, medium_tables):
    all_rows = queries.identified_languages(spark, medium_tables).collect()
    for table_name, id_column in {"pages": "page_id", "documents": "doc_id"}.items():
        rows = [row for row in all_rows if row[id_column] is not None]
        assert len(rows) == len(read_table_rows(medium_tables, table_name))
        assert np.mean([row.text_language == row.declared for row in rows]) >= 0.97
        assert (
            np.mean([row.accepted and row.language == row.declared for row in rows])
            >= 0.97
        )


def test_page_evidence_extracts_text_declared_language_and_host(spark):
    pages = [
        (
            1,
            " HTTPS://me:pw@WWW.Shop.co.uk.:80/a",
            "<HTML xml:lang='de-AT'><b>x</b>&amp;<!--y",
        ),
        (
            2,
            "no address",
            '<meta content="fr" http-equiv="Content-Language"><nav>n</nav>a < b',
        ),
        (3, None, "<script>'<p>s</p>'</script>z<style>unclosed"),
        (4, "//host", None),
    ]
    actual = language.page_evidence(table(spark, "pages", pages)).collect()
    assert_same_rows(
        [
            (row.page_id, (row.text or "").split(), row.declared, row.host)
            for row in actual
        ],
        [
            (1, ["x"], "de", "www.shop.co.uk"),
            (2, ["a", "<", "b"], "fr", None),
            (3, ["z"], None, None),
            (4, [], None, "host"),
        ],
    )


def test_long_text_outweighs_other_signals_and_unknown_script_is_undetermined(identify):
    rng = random.Random(1)
    german = [
        ("http://a.de", f'<html lang="de">{generate_text(rng, 30, "de")}')
        for _ in range(20)
    ]
    french = ("http://a.de", f'<html lang="de">{generate_text(rng, 100_000, "fr")}')
    cyrillic = ("http://a.de", '<html lang="de">совсем другой язык и другие буквы')
    actual = identify(
        [french, cyrillic, *german, *((None, text) for text in EDGE_CASE_TEXTS[:3])]
    )
    assert [(row.language, row.accepted) for row in actual[:2]] == [
        ("fr", True),
        ("und", False),
    ]
    assert [row.accepted for row in actual[2:]] == [True] * 20 + [False] * 3


def test_posterior_is_normalized_product_of_prior_and_evidence(identify, as_if_large):
    rng = random.Random(2)
    host_langs = (
        [("a.x.fr", "de")] * 4
        + [("b.x.fr", "en")] * 3
        + [("y.fr", "fr"), ("z.com", "en")]
    )
    pages = [
        (f"http://{host}/", generate_text(rng, 200, lang)) for host, lang in host_langs
    ]
    empty_page = identify([("http://a.x.fr/", '<html lang="en">'), *pages])[0]

    prior = np.full(4, 1 / 4)
    for lang_counts in ([0, 4, 4, 1], [0, 4, 3, 1], [0, 4, 3, 0], [0, 4, 0, 0]):
        prior = (lang_counts + 10 * prior) / (sum(lang_counts) + 10)
    posterior = prior * [1, 1, 20, 5]
    assert (empty_page.language, empty_page.accepted) == ("en", False)
    assert empty_page.confidence == pytest.approx(posterior[2] / posterior.sum())


def test_host_prior_determines_language_when_text_is_uninformative(identify):
    rng = random.Random(3)
    sites = {"http://one.org": "de", "http://two.org": "fr"}
    pages = [
        (url, generate_text(rng, 50, lang))
        for url, lang in sites.items()
        for _ in range(30)
    ]
    actual = identify(
        [*((url, "404") for url in sites), ("http://new.two.org", ""), *pages]
    )
    assert [row.language for row in actual[:3]] == ["de", "fr", "fr"]
