"""Language identification by Bayesian fusion of text evidence and source metadata.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | address)

The text likelihood is naive Bayes on hashed byte trigrams. The other two terms are estimated from
the rows being classified, by summing the text-only posteriors per declared language and per address
suffix, domain and host. Each address level is smoothed towards its parent level, and estimates are
leave-one-out, so no row counts as evidence for itself.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    zip_with,
)

from prizeledger.llm.arrays import to_byte_buffer
from prizeledger.llm.batches import (
    Batches,
    Columns,
    map_arrow_batches,
    map_text_column,
    split_text_batches,
)
from prizeledger.llm.corpus import (
    deduplicate_by_doc_id,
    lot,
    staged,
    materialize_ids,
    text_or_empty,
    exclude_documents,
)
from prizeledger.operators.skew import join_on

UNDETERMINED = "und"

# Country-code TLDs with one dominant language. Priors for other suffixes come from the data alone.
SUFFIX_LANGUAGES = {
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
    "zh": ("cn", "tw"),
}

_TRIGRAM_HASH_BITS = 16
_MAX_LANGUAGES = 512
# Expected fraction of a language's trigrams that are noise.
_NOISE = 0.01
# Each byte appears in three trigrams, which naive Bayes would otherwise treat as independent.
_OVERLAP = 3
# Prior weights of the suffix and the declared language, before any rows are observed.
_SUFFIX_TRUST, _DECLARED_TRUST = 0.6, 0.8

_LETTER_LOOKUP = np.array(
    [code if code > 127 or chr(code).isalpha() else 0 for code in range(256)], "u4"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against uniform noise, per language and hashed trigram."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's trigram count and language posteriors, with "undetermined" last."""
        trigrams, offsets = _hash_trigrams(texts)
        counts = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for language_index, weights in enumerate(self.weights):
            sums = np.add.reduceat(
                weights[trigrams], offsets[:-1][counts > 0], dtype=np.float64
            )
            scores[counts > 0, language_index] = sums / _OVERLAP
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        return counts, likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, sample_per_language: int = 1_000
) -> LanguageModel:
    """Fit a model on at most ``sample_per_language`` documents per ``lang``, sampled by hash.

    Labels are normalized to their primary language code, so ``pt-BR`` becomes ``pt``. Rows without
    one are dropped.
    """
    labels = docs.select(
        "doc_id", _primary_language_code(col("lang")).alias("label")
    ).dropna()
    label_counts = labels.filter(col("label") != UNDETERMINED).groupBy("label").count()
    doc_counts = dict(label_counts.orderBy("label").take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages.")
    languages = list(doc_counts)
    if not languages:
        return LanguageModel((), np.empty((0, 2**_TRIGRAM_HASH_BITS), np.float32))

    # Presample to avoid skew: each language's window partition gets only about twice the sample size.
    doc_count = map_from_arrays(lit(languages), lit(list(doc_counts.values())))[
        col("label")
    ]
    presample = labels.filter(lot("doc_id") * doc_count < 2 * sample_per_language)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(lot("doc_id"), "doc_id")
    )
    sample = materialize_ids(
        presample.withColumn("place", row_number).filter(
            f"place <= {sample_per_language}"
        )
    )

    def count_trigrams(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            trigrams, offsets = _hash_trigrams(batch["text"])
            language_indices = pc.index_in(
                batch["label"], pa.array(languages)
            ).to_numpy()
            counts = np.bincount(
                language_indices.repeat(np.diff(offsets)) << _TRIGRAM_HASH_BITS
                | trigrams
            )
            yield [np.flatnonzero(counts), counts[counts > 0]]

    training_docs = docs.select("doc_id", text_or_empty()).join(sample, "doc_id")
    sparse_counts = (
        map_arrow_batches(training_docs, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_TRIGRAM_HASH_BITS), np.float32)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        tuple(languages),
        np.log((1 - _NOISE) * frequencies * 2**_TRIGRAM_HASH_BITS + _NOISE),
    )


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, visible ``text``, ``declared`` language and ``host`` from HTML pages."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    host_pattern = r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    language_patterns = [
        r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*\bcontent\s*=\s*["']?([\w-]+)""",
    ]
    declared = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in language_patterns
    ]
    return pages.select(
        "page_id",
        regexp_replace("html", markup_pattern, " ").alias("text"),
        coalesce(*declared).alias("declared"),
        regexp_extract("url", host_pattern, 1).alias("host"),
    )


def extract_document_signals(docs: DataFrame) -> DataFrame:
    """Extract signals from plain documents, with a null ``declared`` and ``source`` as ``host``."""
    declared = lit(None).cast("string").alias("declared")
    return docs.select(
        "doc_id", "text", declared, col("source").cast("string").alias("host")
    )


def identify_languages(
    signals: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.4,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's keys, ``language``, ``confidence``, ``text_language`` and ``accepted``.

    ``signals`` must have ``text``, ``declared`` and ``host`` columns. ``smoothing`` is the row
    count at which a group's own evidence has the same weight as its parent's. A row is accepted if
    its language is known and its confidence reaches ``min_confidence``. Only a few numbers per row
    are shuffled, never the text.

    The language is ``und`` if the text is null, has no letters, or is closer to noise than to any
    language. A null or empty host or declared language provides no evidence, and ties are broken
    alphabetically. Long texts are not truncated. Every row gets a result, including duplicates.
    Other columns are ignored, and empty input returns an empty result.
    """
    labels = [*model.languages, UNDETERMINED]

    def score_texts(texts: pa.Array) -> Columns:
        counts, posteriors = model.posteriors(texts)
        return [
            (counts > 0).astype(np.int64),
            (posteriors * (counts > 0)[:, None]).tolist(),
        ]

    host = nullif(regexp_replace(lower(trim("host")), r"^www\.|\.$", ""), lit(""))
    features = signals.select(
        struct(*keys).alias("keys"),
        _primary_language_code(col("declared")).alias("declared"),
        when(host.contains("."), substring_index(host, ".", -1)).alias("suffix"),
        when(host.like("%.%.%"), substring_index(host, ".", -2)).alias("domain"),
        host.alias("host"),
        text_or_empty(),
    )
    scored = staged(
        map_text_column(features, score_texts, "voters long, votes array<double>")
    )
    posterior_sums = struct(
        F.sum("voters").alias("voters"),
        array(*[F.sum(col("votes")[i]) for i in range(len(labels))]).alias("votes"),
    )
    global_counts = np.array(scored.agg(posterior_sums).first()[0]["votes"], float)
    global_counts = np.nan_to_num(global_counts) + 1
    base_rate = lit((global_counts / global_counts.sum()).tolist())

    def with_smoothed_prior(
        df: DataFrame, group_col: str, parent_prior: Column, output_col: str
    ) -> DataFrame:
        group_totals = (
            scored.dropna(subset=group_col)
            .groupBy(group_col)
            .agg(posterior_sums.alias("group"))
        )
        leave_one_out = zip_with(
            "group.votes", "votes", lambda total, own: F.abs(total - own)
        )
        total_weight = col("group.voters") - col("voters") + smoothing
        smoothed = zip_with(
            leave_one_out,
            parent_prior,
            lambda observed, prior: (observed + smoothing * prior) / total_weight,
        )
        joined = join_on(df, group_totals, [group_col], "left")
        return joined.withColumn(output_col, coalesce(smoothed, parent_prior)).drop(
            "group"
        )

    def build_hint_prior(language: Column, weight: float) -> Column:
        def interpolate(label: Column, probability: Column) -> Column:
            return (1 - weight) * probability + weight * (label == language).cast(
                "double"
            )

        interpolated = zip_with(lit(labels), base_rate, interpolate)
        return when(language.isin(labels), interpolated).otherwise(base_rate)

    suffix_hints = [
        when(col("suffix").isin(*suffixes), code)
        for code, suffixes in SUFFIX_LANGUAGES.items()
    ]
    fused = with_smoothed_prior(
        scored,
        "suffix",
        build_hint_prior(coalesce(*suffix_hints), _SUFFIX_TRUST),
        "prior",
    )
    fused = with_smoothed_prior(fused, "domain", col("prior"), "prior")
    fused = with_smoothed_prior(fused, "host", col("prior"), "prior")
    fused = with_smoothed_prior(
        fused,
        "declared",
        build_hint_prior(col("declared"), _DECLARED_TRUST),
        "as_declared",
    )

    def compute_joint_score(text_posterior: Column, i: Column) -> Column:
        return text_posterior * col("prior")[i] * col("as_declared")[i] / base_rate[i]

    def predict_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        label = element_at(lit(labels), position)
        return when(col("voters") > 0, label).otherwise(UNDETERMINED)

    total_score = aggregate("joint", lit(0.0), lambda acc, x: acc + x)
    predictions = fused.withColumn(
        "joint", transform("votes", compute_joint_score)
    ).select(
        "keys.*",
        predict_language("joint").alias("language"),
        coalesce(try_divide(array_max("joint"), total_score), lit(0.0)).alias(
            "confidence"
        ),
        predict_language("votes").alias("text_language"),
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return predictions.withColumn("accepted", is_accepted)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep documents accepted as one of ``languages`` (by default, any language in the model).

    A model fitted without any labels cannot classify, so no language filter is applied. Null and
    duplicate ids are handled by ``corpus.deduplicate_by_doc_id``. All columns are preserved.
    """
    docs = deduplicate_by_doc_id(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(extract_document_signals(docs), model)
    should_keep = col("accepted") & col("language").isin(
        list(languages or model.languages)
    )
    return exclude_documents(docs, predictions.filter(~should_keep))


def _primary_language_code(tag: Column) -> Column:
    code = regexp_extract(
        lower(trim(tag.cast("string"))), r"^([a-z]{2,3})(?:[-_]|$)", 1
    )
    return nullif(code, lit(""))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigrams centred on each letter byte, and each text's offsets into them."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    letters = _LETTER_LOOKUP[data]
    trigrams = (
        letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    ) * 0x9E3779B1 >> 32 - _TRIGRAM_HASH_BITS
    positions = np.flatnonzero(letters[1:-1])
    return trigrams[positions].astype(np.int64), np.searchsorted(positions, offsets)
