"""Train per-language subword piece probabilities and use them for language identification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col
from dialworth.llm.batches import (
    Words,
    configure_arrow_batch_size,
    slice_bounds,
    slice_text_batches,
)
from dialworth.llm.corpus import unique_column_name, text_or_empty, uniform
from dialworth.llm.language.lattice import (
    PieceTrie,
    build_lattices,
    extract_letter_runs,
    log_likelihoods,
)
from dialworth.session import register_module_by_value
from dialworth.sources.scratch import ScratchTable

register_module_by_value(__name__)

UNDETERMINED = "und"
# Limits the size of the broadcast model, which holds one probability per language and piece.
MAX_LANGUAGES = 256

# Probability mass spread uniformly over the vocabulary to cover pieces unseen in a language.
_SMOOTHING = 0.01
# A script is known if it accounts for at least this fraction of some language's pieces.
_KNOWN_SCRIPT_THRESHOLD = 0.001
_FIRST_LEAD_BYTE = 0xC0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A unigram model over subword pieces for language identification.

    Row ``i`` of ``probabilities`` is the piece distribution of ``languages[i]``. ``scripts``
    approximates each piece's script by its highest UTF-8 lead byte, or 0 for ASCII.
    """

    languages: Sequence[str]
    trie: PieceTrie
    scripts: np.ndarray
    probabilities: np.ndarray

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, replacing any existing columns with those names.

        The prediction is the maximum-likelihood language for the whole text, with ties broken by
        code point order. ``score`` is its posterior probability over the trained languages plus an
        unknown-language class, so it is near 0 for text in a script that no trained language uses.
        An unseen language in a known script is classified as the closest trained language. Null
        texts and texts without letters get ``UNDETERMINED`` with score 0, as do all texts if the
        model has no languages.

        Reads only the text column and requires no shuffle. All rows are preserved regardless of
        their other columns. Duplicate rows get identical results, and empty input returns no rows.
        """
        temp_col = unique_column_name(docs, "verdict")
        labels = F.lit([*self.languages, UNDETERMINED])
        scored = docs.withColumn(temp_col, self._verdict(docs, text))
        result = {
            "lang_pred": labels[col(temp_col)["language"]],
            "score": col(temp_col)["score"],
        }
        return scored.withColumns(result).drop(temp_col)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (default: any) scoring at least ``min_score``."""
        allowed = self.languages if languages is None else languages
        lang_ids = [
            index
            for index, language in enumerate(self.languages)
            if language in allowed
        ]
        temp_col = unique_column_name(docs, "verdict")
        predicate = col(temp_col)["language"].isin(lang_ids) & (
            col(temp_col)["score"] >= min_score
        )
        return (
            docs.withColumn(temp_col, self._verdict(docs, text))
            .filter(predicate)
            .drop(temp_col)
        )

    def _verdict(self, docs: DataFrame, text: str) -> Column:
        configure_arrow_batch_size(docs.sparkSession)
        with_unknown = np.vstack([self.probabilities, self._unknown_language()])
        model = replace(self, probabilities=with_unknown)._broadcast(docs)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [_predict_languages(model, texts[a:b]) for a, b in slice_bounds(texts)]
            )

        return F.arrow_udf(predict_batch, "language int, score double")(
            text_or_empty(text)
        )

    def _unknown_language(self) -> np.ndarray:
        """Return a smoothed uniform distribution over the pieces of unknown scripts."""
        min_prob = _SMOOTHING / len(self.scripts)
        is_unknown = np.ones(len(self.scripts), bool)
        for piece_probs in self.probabilities:
            script_probs = np.bincount(self.scripts, piece_probs - min_prob)
            is_unknown &= script_probs[self.scripts] < _KNOWN_SCRIPT_THRESHOLD
        return (1 - _SMOOTHING) * is_unknown / max(is_unknown.sum(), 1) + min_prob

    def _broadcast(self, df: DataFrame) -> Broadcast:
        arrays = self.trie.steps, self.trie.pieces, self.probabilities
        return df.sparkSession.sparkContext.broadcast(arrays)


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    documents_per_language: int | None = 10_000,
    n_iterations: int = 3,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a probability distribution over ``pieces`` for each labelled language.

    Word counts are computed once from a hash-based sample of about ``documents_per_language``
    texts (``None`` uses all texts). Each expectation-maximization iteration then sums the expected
    piece counts over the distinct words under the current model.

    Rows with a null text or label are ignored. If no rows remain, the model has no languages.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col(text).cast("string").alias("text"), col(label).cast("string").alias("label")
    ).dropna()
    counts = dict(
        labelled.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} names more than {MAX_LANGUAGES} languages"
        )
    uniform_probs = np.full((len(counts), len(pieces)), 1 / len(pieces))
    highest_bytes = np.array([max(piece, default=0) for piece in pieces])
    scripts = np.where(highest_bytes >= _FIRST_LEAD_BYTE, highest_bytes, 0)
    model = LanguageModel(list(counts), PieceTrie.of(pieces), scripts, uniform_probs)
    if not counts:
        return model

    lang_id = (F.array_position(F.lit(list(counts)), F.col("label")) - 1).cast("int")
    sample_rates = F.lit(
        [(documents_per_language or count) / count for count in counts.values()]
    )
    sample = labelled.filter(uniform("text") < sample_rates[lang_id])
    word_counts = ScratchTable(
        sample.select("text", lang_id.alias("language"))
        .mapInArrow(_count_words, "language int, word string, n double")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )
    for _ in range(n_iterations):
        model = _reestimate(model, word_counts.rows)
    word_counts.discard()
    return model


def _reestimate(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    model_bc = model._broadcast(word_counts)
    sums = (
        word_counts.mapInArrow(
            partial(_compute_expected_counts, model_bc),
            "language long, piece long, n double",
        )
        .groupBy("language", "piece")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    model_bc.destroy()
    counts = np.zeros_like(model.probabilities)
    counts[sums["language"].to_numpy(), sums["piece"].to_numpy()] = sums["n"].to_numpy()
    piece_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * piece_probs + _SMOOTHING / counts.shape[1]
    return replace(model, probabilities=smoothed)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            words = Words.of(batch["text"].filter(lang_ids == lang_id))
            runs = extract_letter_runs(words.distinct)
            frequencies = np.repeat(np.bincount(words.codes), runs.counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(runs.distinct), lang_id),
                    "word": runs.distinct,
                    "n": np.bincount(runs.codes, frequencies).astype(np.float64),
                }
            )


def _compute_expected_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    transitions, pieces, probabilities = model.value
    trie = PieceTrie(transitions, pieces)
    counts = np.zeros_like(probabilities)
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            word_counts = batch.filter(lang_ids == lang_id)
            for lattice in build_lattices(trie, word_counts["word"]):
                frequencies = word_counts["n"].to_numpy()
                counts[lang_id] += lattice.expected_counts(
                    probabilities[lang_id], frequencies
                )
    lang_id, piece_id = np.nonzero(counts)
    yield pa.record_batch(
        {"language": lang_id, "piece": piece_id, "n": counts[lang_id, piece_id]}
    )


def _predict_languages(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Return the index and posterior of the most likely trained language for each text.

    The model's last row is the unknown-language class. Texts without letters get its index.
    """
    transitions, pieces, probabilities = model.value
    words = Words.of(texts)
    runs = extract_letter_runs(words.distinct)
    run_log_probs = log_likelihoods(
        PieceTrie(transitions, pieces), probabilities, runs.distinct
    )
    log_probs = words.sum_per_text(runs.sum_per_text(run_log_probs))

    n_languages = len(probabilities) - 1
    lang_ids = np.full(len(texts), n_languages, np.int32)
    scores = np.zeros(len(texts))
    has_letters = log_probs[:, :n_languages].any(axis=1)
    if has_letters.any():
        log_probs = log_probs[has_letters]
        likelihoods = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        lang_ids[has_letters] = log_probs[:, :n_languages].argmax(axis=1)
        scores[has_letters] = likelihoods[:, :n_languages].max(
            axis=1
        ) / likelihoods.sum(axis=1)
    return pa.StructArray.from_arrays([lang_ids, scores], ["language", "score"])
