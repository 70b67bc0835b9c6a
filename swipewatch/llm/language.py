"""Language identification with one unigram model per language over a fixed public vocabulary.

Each model assigns a probability to every subword piece in the vocabulary. A text's likelihood is the sum,
over all segmentations, of the product of the piece probabilities, computed with the forward algorithm.
Pieces never cross the boundary before a space, so the likelihood factorises over words and each distinct
word is scored only once. Runs without spaces are split into words every `MAX_WORD_BYTES`.

Training runs expectation maximisation (EM) over the word counts of all labelled text; only the
language-by-piece table is collected to the driver.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from swipewatch.llm.batches import (
    SLICE_BYTES,
    WordCache,
    cut_before_spaces,
    slices,
    to_struct_array,
    sum_per_text,
    unpack_binary,
)
from swipewatch.llm.columns import cache_per_worker, make_text_udf, sanitised_text
from swipewatch.llm.tables import MULTILINGUAL_RANKS, read_ranked_tokens
from swipewatch.sources.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_WORD_BYTES = 4096

# Limit on word bytes times languages per lattice, which bounds a task's memory usage.
_LATTICE_CELLS = 1 << 18


class PieceTrie:
    """Trie that finds all occurrences of vocabulary pieces in a batch of words."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # This node order keeps the transitions sorted, and transition i leads to node i + 1.
        self._steps = np.array(
            [
                *(nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]),
                1 << 62,
            ]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> "Lattice":
        """Build the lattice of all segmentations of the lowercased `words`, which must be non-empty."""
        data, offsets = unpack_binary(pc.utf8_lower(words.cast(pa.large_string())))
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges = []
        for length in count(1):
            transitions = nodes << 8 | data[starts + length - 1]
            positions = np.searchsorted(self._steps, transitions)
            is_match = self._steps[positions] == transitions
            starts = starts[is_match]
            nodes = positions[is_match] + 1
            is_terminal = self._piece_at[nodes] >= 0
            edges.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    self._piece_at[nodes[is_terminal]],
                )
            )
            has_next_byte = starts + length < offsets[word_indices[starts] + 1]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]
            if not len(starts):
                break
        starts, ends, pieces = map(np.concatenate, zip(*edges, strict=True))
        return Lattice(
            offsets + np.arange(len(offsets)),
            word_indices[starts],
            starts,
            ends,
            pieces,
        )


class Lattice:
    """Segmentation graphs for a batch of words, with a state per byte boundary and an edge per matching piece."""

    def __init__(
        self,
        offsets: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ):
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._words = words
        self._sources = starts + words
        self._targets = ends + words
        self._pieces = pieces

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log likelihoods marginalised over all segmentations, with shape (words, languages).

        `log_probs` has shape (pieces, languages).
        """
        return self._sweep(self._first, self._sources, self._targets, log_probs)[
            self._last
        ]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under one language, with `weights` as the word frequencies."""
        forward = self._sweep(self._first, self._sources, self._targets, log_probs)
        backward = self._sweep(self._last, self._targets, self._sources, log_probs)
        edge_log_probs = (
            forward[self._sources] + log_probs[self._pieces] + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][self._words])
        return np.bincount(
            self._pieces, posteriors * weights[self._words], len(log_probs)
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each state from its word's origin.

        All words are processed together, one byte position at a time.
        """
        distances = np.abs(targets - origins[self._words])
        order = np.argsort(distances << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        groups = np.append(np.flatnonzero(np.diff(targets, prepend=-1)), len(targets))
        levels = np.append(
            np.flatnonzero(np.diff(distances[order[groups[:-1]]], prepend=0)),
            len(groups) - 1,
        )
        log_weights = np.zeros((self._last[-1] + 1, *log_probs.shape[1:]))
        for low, high in pairwise(levels.tolist()):
            group_starts = groups[low:high]
            edges = slice(groups[low], groups[high])
            path_scores = log_weights[sources[edges]] + log_probs[pieces[edges]]
            log_weights[targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start
            )
        return log_weights


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram model parameters: sorted `languages`, vocabulary `pieces`, and `log_probs` shaped (pieces, languages)."""

    languages: list[str]
    pieces: list[bytes]
    log_probs: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table with one row per language. `path` must not already exist."""
        schema = pa.schema({"lang": pa.string(), "log_probs": pa.list_(pa.float32())})
        table = pa.table(
            {"lang": self.languages, "log_probs": list(self.log_probs.T)}, schema
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: str = MULTILINGUAL_RANKS
    ) -> "LanguageModel":
        """Load a model written by `save`. `vocabulary` must match the one used for training."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        pieces = read_ranked_tokens(vocabulary)
        log_probs = (
            pc.list_flatten(table["log_probs"])
            .to_numpy()
            .reshape(len(table), len(pieces))
        )
        return cls(table["lang"].to_pylist(), pieces, np.ascontiguousarray(log_probs.T))


def train(
    labelled: DataFrame,
    vocabulary: str = MULTILINGUAL_RANKS,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`, including duplicate rows.

    With no labelled text, the model has no languages. More than `MAX_LANGUAGES` raises `ValueError`.

    Args:
        labelled: DataFrame with `text` and `lang` columns.
        vocabulary: A `.tiktoken` file.
        iterations: Number of EM iterations, starting from a uniform distribution.
        smoothing: Fraction of each language's probability mass spread uniformly over all pieces.
    """
    spark = labelled.sparkSession
    pieces = read_ranked_tokens(vocabulary)
    labelled = labelled.where(col("lang").isNotNull())
    texts = labelled.select(
        sanitised_text("lang").alias("lang"), sanitised_text().alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word binary, weight long"
    )
    words = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("weight").alias("weight")),
        "words",
    )
    languages = sorted(
        row.lang for row in words.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    trie = cache_per_worker(spark, partial(PieceTrie, pieces))
    log_probs = np.full((len(languages), len(pieces)), -np.log(len(pieces)), np.float32)
    for _ in range(iterations if languages else 0):
        model_bc = spark.sparkContext.broadcast(
            dict(zip(languages, log_probs, strict=True))
        )
        expected = words.mapInArrow(
            partial(_expectation_step, trie=trie, model=model_bc),
            "lang string, piece long, uses double",
        )
        totals = (
            expected.groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        model_bc.unpersist()
        counts = np.zeros(log_probs.shape)
        counts[
            pc.index_in(totals["lang"], pa.array(languages)).to_numpy(),
            totals["piece"].to_numpy(),
        ] = totals["uses"]
        probs = counts / counts.sum(axis=1, keepdims=True)
        log_probs = np.log((1 - smoothing) * probs + smoothing / len(pieces)).astype(
            np.float32
        )
    return LanguageModel(languages, pieces, np.ascontiguousarray(log_probs.T))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, its most likely language `lang_pred`, and a confidence `score` from 0 to 1.

    Predictions use only the text, untruncated. The score is the language's posterior under a uniform
    prior, with log likelihoods divided by the square root of the word count because words are not
    independent. Ties go to the language that sorts first. The result is `und` with score 0 if the text
    is null or has no letters, or if the model has no languages. Null and duplicate ids pass through.
    Other columns are ignored, and an empty input returns no rows.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep the rows that `identify_languages` assigns to one of `languages` with a score of at least `min_score`.

    All columns are preserved. `languages` defaults to all of the model's languages. If the model has
    none, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(docs, model).alias("verdict")
    )
    is_allowed = col("verdict.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_allowed & (col("verdict.score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return sanitised_text().rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    max_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // len(model.languages))
    predict = make_text_udf(
        docs.sparkSession,
        partial(_LanguageClassifier, model),
        "lang_pred string, score double",
        max_bytes,
    )
    return predict(when(_has_letter(), sanitised_text()).otherwise(""))


class _LanguageClassifier:
    """Predicts a language and confidence score for each text in an Arrow array."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._trie = PieceTrie(model.pieces)
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._cache = WordCache(self._score_words, np.float32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = cut_before_spaces(texts, MAX_WORD_BYTES)
        n_languages = len(self._model.languages)
        word_counts = np.diff(words.offsets)
        totals = sum_per_text(
            self._cache(words)[0].reshape(-1, n_languages), words.offsets, np.float64
        )
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(word_counts, 1)
        )[:, None]
        return to_struct_array(
            lang_pred=self._names.take(
                np.where(word_counts > 0, totals.argmax(axis=1), n_languages)
            ),
            score=(word_counts > 0) / np.exp(logits).sum(axis=1),
        )

    def _score_words(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in slices(
            pa.array(words, pa.large_binary()),
            _LATTICE_CELLS // len(self._model.languages),
        ):
            scores = self._trie.lattice(batch).log_likelihoods(self._model.log_probs)
            yield from (row.tobytes() for row in scores.astype(np.float32))


def _group_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        for texts in slices(rows["text"]):
            words = cut_before_spaces(texts, MAX_WORD_BYTES)
            distinct = words.vocabulary.cast(pa.binary())
            weights = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(distinct)),
                    "word": distinct,
                    "weight": weights,
                }
            )


def _expectation_step(
    batches: Iterable[pa.RecordBatch], trie, model
) -> Iterator[pa.RecordBatch]:
    for language, rows in _group_by_language(batches):
        weights = rows["weight"].to_numpy()
        for words in slices(rows["word"], _LATTICE_CELLS):
            counts = (
                trie()
                .lattice(words)
                .expected_counts(model.value[language.as_py()], weights[: len(words)])
            )
            pieces = np.flatnonzero(counts)
            weights = weights[len(words) :]
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(pieces)),
                    "piece": pieces,
                    "uses": counts[pieces],
                }
            )
