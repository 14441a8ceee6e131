"""Identify the language of web pages by Bayesian fusion of their text and metadata.

The posterior is the product of three terms: the likelihood of the visible text, the likelihood of
the language declared in the HTML, and a prior from the page's URL. The reliability of declarations
and the language distribution of each host are estimated by aggregating the corpus's own text
posteriors as soft counts (the ``votes`` columns).

The prior is smoothed hierarchically: corpus, top-level domain (TLD), domain, host. Each level excludes
the pages of its child level, and a page is excluded from its own prior, so no evidence is counted twice.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from auditsift.functions.columns import ColumnOrName, bind, to_column
from auditsift.llm.inputs import load_corpus_table, null_to_empty, url_host
from auditsift.llm.language_model import LanguageModel
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.workspace import save

# Country-code TLDs, keyed by the majority language of their sites.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Matches comments and script, style, nav, aside and footer elements with their content, plus other tags and entities.
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|aside|footer)(?=[\s>]).*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w{1,10};"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
# Matches the registered domain, allowing for two-label suffixes such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


@dataclass(frozen=True)
class FusionSettings:
    """Hyperparameters for the priors, which are updated with evidence from the corpus.

    Each level of the hierarchy uses its parent as a prior with a pseudocount of ``smoothing`` pages. A declared
    language is assumed correct with probability ``declared_trust``, and a country-code TLD with ``suffix_trust``.
    """

    smoothing: float = 4.0
    declared_trust: float = 0.8
    suffix_trust: float = 0.7


def identify_languages(
    pages: DataFrame, model: LanguageModel, settings: FusionSettings = FusionSettings()
) -> DataFrame:
    """Predict a ``language`` and its ``probability`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text_language``, ``declared_language`` and ``address_language`` give the prediction from each
    signal on its own. Ties resolve to the language that sorts first.

    A page with null or empty HTML, or no visible letters, has a null text language and is classified
    from the other signals. Pages are never truncated. A declared language unknown to the model is
    ignored. A page without a host uses the corpus prior. Duplicate rows are counted separately.
    """
    labels = lit(model.languages)
    n_languages = len(model.languages)
    scores = col("scores")
    zeros = array_repeat(lit(0.0), n_languages)
    has_text = array_min(scores) < 0
    scored_df = save(
        pages.select(
            "page_id",
            nullif(regexp_replace(url_host(), r"^.*@|\.?(:\d*)?$", ""), lit("")).alias(
                "host"
            ),
            nullif(
                lower(regexp_extract(null_to_empty("html"), _HTML_LANG_PATTERN, 1)),
                lit(""),
            ).alias("declared_language"),
            model.log_likelihoods(
                pages.sparkSession, regexp_replace("html", _BOILERPLATE_PATTERN, " ")
            ).alias("scores"),
        ).withColumns(
            {
                "votes": when(has_text, _softmax(scores)).otherwise(zeros),
                "declared": coalesce(
                    array_position(labels, col("declared_language")), lit(0)
                ),
            }
        )
    )
    # Row 0 is for a missing or unknown declaration, followed by one row per declared language.
    confusion_matrix = np.zeros((n_languages + 1, n_languages))
    for declared, counts in (
        scored_df.groupBy("declared").agg(_sum_vectors("votes", n_languages)).collect()
    ):
        confusion_matrix[declared] = counts
    corpus_prior = (confusion_matrix.sum(axis=0) + 1) / (
        confusion_matrix.sum() + n_languages
    )
    declared = lit(_declaration_log_likelihoods(confusion_matrix, settings).tolist())[
        col("declared")
    ]

    hosts_df = broadcast_if_small(
        _compute_host_priors(scored_df, model.languages, corpus_prior, settings)
    )
    url_prior = coalesce(
        _leave_one_out_posterior("host_votes", "votes", col("above"), settings),
        lit(corpus_prior.tolist()),
    )
    posterior = _softmax(
        _add_vectors(
            _add_vectors(scores, declared), transform("address", lambda prob: log(prob))
        )
    )

    def argmax_language(values: ColumnOrName) -> Column:
        return labels[array_position(values, array_max(values)) - 1]

    return (
        lookup_join(scored_df, hosts_df, ["host"])
        .withColumn("address", url_prior)
        .withColumn("fused", posterior)
        .select(
            "page_id",
            argmax_language("fused").alias("language"),
            array_max("fused").alias("probability"),
            when(has_text, argmax_language(scores)).alias("text_language"),
            "declared_language",
            argmax_language("address").alias("address_language"),
            "host",
        )
    )


def _declaration_log_likelihoods(
    confusion_matrix: np.ndarray, settings: FusionSettings
) -> np.ndarray:
    """Return log P(declaration | language), indexed by [declaration, language]. Row 0 (undeclared) is all zeros."""
    n_languages = confusion_matrix.shape[1]
    prior = (
        settings.declared_trust * np.eye(n_languages)
        + (1 - settings.declared_trust) / n_languages
    )
    counts = confusion_matrix[1:] + settings.smoothing * n_languages * prior
    return np.vstack([np.zeros(n_languages), np.log(counts / counts.sum(axis=0))])


def _compute_host_priors(
    scored_df: DataFrame,
    languages: list[str],
    corpus_prior: np.ndarray,
    settings: FusionSettings,
) -> DataFrame:
    """Return each ``host`` with its summed soft counts (``host_votes``) and its parent levels' prior (``above``)."""
    n_languages, host = len(languages), col("host")
    hosts_df = save(
        scored_df.filter(host.isNotNull())
        .groupBy("host")
        .agg(_sum_vectors("votes", n_languages).alias("host_votes"))
        .withColumns(
            {
                "domain": coalesce(
                    nullif(regexp_extract(host, _DOMAIN_PATTERN, 1), lit("")), host
                ),
                "suffix": substring_index(host, ".", -1),
            }
        )
    )
    enriched_df = hosts_df
    for level in ("domain", "suffix"):
        totals_df = hosts_df.groupBy(level).agg(
            _sum_vectors("host_votes", n_languages).alias(f"{level}_votes")
        )
        enriched_df = lookup_join(enriched_df, totals_df, [level], "inner")

    prior = lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(n_languages)):
        tld_prior = (
            settings.suffix_trust * one_hot + (1 - settings.suffix_trust) * corpus_prior
        )
        if language in COUNTRY_SUFFIXES:
            prior = when(
                col("suffix").isin(*COUNTRY_SUFFIXES[language]), lit(tld_prior.tolist())
            ).otherwise(prior)
    prior = _leave_one_out_posterior("suffix_votes", "domain_votes", prior, settings)
    return enriched_df.select(
        "host",
        "host_votes",
        _leave_one_out_posterior("domain_votes", "host_votes", prior, settings).alias(
            "above"
        ),
    )


def _leave_one_out_posterior(
    total_col: str, held_out_col: str, prior: Column, settings: FusionSettings
) -> Column:
    """Return a level's Dirichlet posterior, excluding the counts of the child that will use it as a prior."""
    counts = zip_with(
        total_col,
        held_out_col,
        lambda total, held_out: greatest(total - held_out, lit(0.0)),
    )
    return _normalise(
        zip_with(counts, prior, lambda count, prob: count + settings.smoothing * prob)
    )


def _sum_vectors(vectors: ColumnOrName, size: int) -> Column:
    return array(*[F.sum(to_column(vectors)[i]) for i in range(size)])


def _add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda total, value: total + value,
            lambda total: transform(values, lambda value: value / total),
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    return _normalise(bind(logits, exponentiate))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page, using a text model fitted on all labelled documents."""
    model = LanguageModel.fit(load_corpus_table(spark, data_dir, "documents"))
    return identify_languages(load_corpus_table(spark, data_dir, "pages"), model)
