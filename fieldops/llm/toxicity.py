"""k-NN toxicity scoring using exact TF-IDF cosine similarity over a block-max inverted index.

A toxic document differs from a clean one in a few words out of hundreds, so similarity over all words
would match neighbours by language and topic. The vocabulary is therefore limited to terms that are
significantly more frequent in toxic examples. Neighbour votes are weighted by inverse distance and
calibrated to probabilities by logistic regression. Calibration uses out-of-fold votes, for examples
held out of both feature selection and the index.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from fieldops.llm.block_max import BlockMaxIndex
from fieldops.llm.examples import (
    NUM_FOLDS,
    MAX_EXAMPLES,
    collect_examples,
    held_out,
    sample_labelled_examples,
    sigmoid,
)
from fieldops.llm.rows import row_struct
from fieldops.llm.tables import read_documents, read_labels
from fieldops.llm.tasks import Batches, map_batches, map_column
from fieldops.llm.words import rebatch_by_bytes, slice_by_bytes, split_words
from fieldops.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 15
# Prefixes of these lengths also count as terms, which lets inflected forms match in any language.
STEM_LENGTHS = (4, 5, 6, 7)
MIN_ODDS_RATIO = 10
# A term is significant if its G statistic is at least this factor times log(number of terms tested).
SIGNIFICANCE_FACTOR = 1.6

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
_DISTANCE_FLOOR = 0.1
_PREDICTION_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: bigint, label: int, cosine: double>>"


class _TermCounts(NamedTuple):
    """Sparse document-term count matrix in COO format, sorted by row and then term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return _TermCounts(*(values[mask] for values in self))

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(np.bincount(self.rows, weights * weights))[self.rows]


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, _TermCounts]:
    """Count lowercased alphanumeric tokens and their stems, restricted to ``vocabulary`` if given."""
    words = split_words(texts)
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), _SEPARATOR_PATTERN
    )
    tokens, word_ids = token_lists.flatten(), offsets_to_row_indices(
        np.asarray(token_lists.offsets)
    )
    lengths = np.asarray(pc.utf8_length(tokens))
    stems = (
        pc.utf8_replace_slice(tokens.filter(lengths >= size), size, 2**31, "*")
        for size in STEM_LENGTHS
    )
    terms = pa.concat_arrays([tokens.filter(lengths > 0), *stems])
    word_ids = np.concatenate(
        [word_ids[lengths >= size] for size in (1, *STEM_LENGTHS)]
    )

    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = np.asarray(pc.index_in(terms, vocabulary).fill_null(-1))
    term_ids, word_ids = term_ids[term_ids >= 0], word_ids[term_ids >= 0]
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    positions = np.flatnonzero((terms_per_word > 0)[words.codes])
    codes = words.codes[positions]
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    term_ids = term_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    row_term_keys = np.sort(np.repeat(rows, terms_per_word[codes]) << 32 | term_ids)
    key_offsets = run_offsets(row_term_keys)
    return vocabulary, _TermCounts(
        *np.divmod(row_term_keys[key_offsets[:-1]], 1 << 32), np.diff(key_offsets)
    )


def _compute_g_statistic(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    total_toxic: int,
    total_clean: int,
) -> np.ndarray:
    """Compute each term's G statistic from its per-class document counts, or 0 if it is below ``MIN_ODDS_RATIO``."""
    observed = np.array(
        [
            [toxic_counts, total_toxic - toxic_counts],
            [clean_counts, total_clean - clean_counts],
        ],
        float,
    )
    expected = (
        observed.sum(axis=0, keepdims=True)
        * observed.sum(axis=1, keepdims=True)
        / max(total_toxic + total_clean, 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    odds = (observed[:, 0] + 0.5) / (observed[:, 1] + 0.5)
    return np.where(
        odds[0] >= MIN_ODDS_RATIO * odds[1],
        2 * (observed * np.log(ratios)).sum(axis=(0, 1)),
        0,
    )


def _select_candidate_terms(examples: DataFrame) -> tuple[pa.Array, float]:
    """Return the significant and near-significant terms, and the significance threshold adjusted for multiple testing."""
    class_counts = dict(examples.groupBy("label").count().collect())

    def count_docs_by_class(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            terms, counts = count_terms(batch["text"])
            is_toxic = np.asarray(batch["label"])[counts.rows] == 1
            doc_freqs = [
                np.bincount(counts.terms[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [terms.cast(pa.string()), *doc_freqs], ["term", "toxic", "clean"]
            )

    def score_terms(doc_freqs: pa.StructArray) -> pa.Array:
        return pa.array(
            _compute_g_statistic(
                *map(np.asarray, doc_freqs.flatten()),
                class_counts.get(1, 0),
                class_counts.get(0, 0)
            )
        )

    partial_counts = map_batches(
        examples.select("text", "label"),
        count_docs_by_class,
        "term string, toxic bigint, clean bigint",
    )
    totals = partial_counts.groupBy("term").agg(
        F.expr("struct(sum(toxic) AS toxic, sum(clean) AS clean) AS found")
    )
    tested_terms = materialize(totals.where("found.toxic + found.clean > 2"))
    g_threshold = SIGNIFICANCE_FACTOR * math.log(max(tested_terms.count(), 2))
    scored_terms = tested_terms.select(
        "term",
        map_column(tested_terms.sparkSession, score_terms, "found", "double").alias(
            "g"
        ),
    )
    candidates = scored_terms.where(F.col("g") >= 0.75 * g_threshold).orderBy(
        F.desc("g"), "term"
    )
    return (
        pa.array([row.term for row in candidates.collect()], pa.large_string()),
        g_threshold,
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents."""

    def count_doc_freqs(batches: Batches) -> Batches:
        # The last entry holds the total document count.
        partial_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            partial_freqs[:-1] += np.bincount(
                count_terms(batch["text"], vocabulary)[1].terms,
                minlength=len(vocabulary),
            )
            partial_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.arange(len(partial_freqs)), "found": partial_freqs}
        )

    totals = (
        map_batches(docs.select("text"), count_doc_freqs, "term bigint, found bigint")
        .groupBy("term")
        .sum("found")
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term_id, doc_count in totals.collect():
        doc_freqs[term_id] = doc_count
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1


class _NeighbourIndex(NamedTuple):
    """Nearest-neighbour index of labelled examples. ``examples`` maps index rows to example positions."""

    index: BlockMaxIndex
    examples: np.ndarray
    labels: np.ndarray
    selected: np.ndarray
    idf: np.ndarray
    k: int

    @classmethod
    def fit(
        cls,
        counts: _TermCounts,
        labels: np.ndarray,
        train_mask: np.ndarray,
        idf: np.ndarray,
        g_threshold: float,
        k: int,
    ) -> Self:
        """Select terms and build the index using only the examples in ``train_mask``."""
        counts = counts.where(train_mask[counts.rows])
        doc_freqs = [
            np.bincount(counts.terms[labels[counts.rows] == label], minlength=len(idf))
            for label in (1, 0)
        ]
        selected = (
            _compute_g_statistic(
                *doc_freqs, labels[train_mask].sum(), (1 - labels[train_mask]).sum()
            )
            >= g_threshold
        )
        counts = counts.where(selected[counts.terms])
        weights = counts.unit_weights(idf)
        # Examples with the same highest-weighted term share blocks, which keeps the block-max bounds tight.
        top_entries = np.lexsort((-weights, counts.rows))[run_offsets(counts.rows)[:-1]]
        examples = counts.rows[top_entries][
            np.lexsort((-weights[top_entries], counts.terms[top_entries]))
        ]
        index_rows = np.zeros(len(labels), np.int64)
        index_rows[examples] = np.arange(len(examples))
        return cls(
            BlockMaxIndex(index_rows[counts.rows], counts.terms, weights),
            examples,
            labels,
            selected,
            idf,
            k,
        )

    def search(
        self, counts: _TermCounts, num_queries: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest examples, their cosine similarities and the per-query offsets."""
        counts = counts.where(self.selected[counts.terms])
        weights = counts.unit_weights(self.idf)
        row_offsets = run_offsets(counts.rows)
        matches = [
            self.index.nearest(counts.terms[start:end], weights[start:end], self.k)
            for start, end in itertools.pairwise(row_offsets)
        ]
        match_counts = np.zeros(num_queries, np.int64)
        match_counts[counts.rows[row_offsets[:-1]]] = [len(rows) for rows, _ in matches]
        rows, cosines = map(
            np.concatenate,
            zip((np.empty(0, np.int64), np.empty(0)), *matches, strict=True),
        )
        return self.examples[rows], cosines, lengths_to_offsets(match_counts)

    def votes(
        self, examples: np.ndarray, cosines: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return per-query calibration features: an intercept and log1p of the total toxic and clean neighbour weights."""
        weights = cosines / (1 - cosines + _DISTANCE_FLOOR)
        query_indices = offsets_to_row_indices(offsets)
        is_toxic = self.labels[examples]
        weight_sums = [
            np.bincount(query_indices, weights * mask, len(offsets) - 1)
            for mask in (is_toxic, 1 - is_toxic)
        ]
        return np.column_stack([np.ones(len(offsets) - 1), *map(np.log1p, weight_sums)])


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with weak L2 regularisation toward the uncalibrated vote odds."""
    prior_coefficients = np.array([0.0, 1.0, -1.0])
    reg_param = 0.5
    coefficients = np.zeros(3)
    for _ in range(60):
        probabilities = sigmoid(votes @ coefficients)
        gradient = votes.T @ (probabilities - labels) + reg_param * (
            coefficients - prior_coefficients
        )
        hessian = (
            votes.T * probabilities * (1 - probabilities)
        ) @ votes + reg_param * np.eye(3)
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return coefficients


class ToxicityModel(NamedTuple):
    vocabulary: pa.Array
    neighbours: _NeighbourIndex
    doc_ids: np.ndarray
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity score, matched index terms and nearest examples."""
        counts = count_terms(texts, self.vocabulary)[1]
        counts = counts.where(self.neighbours.selected[counts.terms])
        examples, cosines, offsets = self.neighbours.search(counts, len(texts))
        scores = sigmoid(
            (self.neighbours.votes(examples, cosines, offsets) * self.calibration).sum(
                axis=1
            )
        )
        terms = self.vocabulary.cast(pa.string()).take(counts.terms)
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[examples], self.neighbours.labels[examples], cosines],
            ["doc_id", "label", "cosine"],
        )
        term_offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
        fields = [
            pa.array(scores),
            to_list_array(terms, term_offsets),
            to_list_array(evidence, offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "terms", "evidence"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    k: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Index at most ``max_examples`` labelled documents (see :func:`sample_labelled_examples`) on all significant terms.

    Sampling bounds the model size. Document frequencies are counted over all of ``docs``. With no labels every
    score is 0.5; with only one class, scores approximate that class's smoothed proportion.
    """
    spark = docs.sparkSession

    def vectorize(texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in slice_by_bytes(texts):
            counts = count_terms(texts[chunk], vocabulary)[1]
            entries = pa.StructArray.from_arrays(
                [counts.terms, counts.counts], ["term", "count"]
            )
            yield to_list_array(
                entries, np.searchsorted(counts.rows, np.arange(len(texts[chunk]) + 1))
            )

    with scratch_scope(spark):
        sample = sample_labelled_examples(docs, labels, label, max_examples)
        vocabulary, g_threshold = _select_candidate_terms(sample)
        vector_type = "array<struct<term: bigint, count: bigint>>"
        vectors = map_column(
            spark, lambda texts: pa.concat_arrays(vectorize(texts)), "text", vector_type
        )
        examples = collect_examples(
            sample.select("doc_id", "draw", "label", vectors.alias("vector"))
        )
    idf = _compute_idf(docs, vocabulary)

    vectors = examples["vector"].combine_chunks()
    example_labels = np.asarray(examples["label"])
    counts = _TermCounts(
        offsets_to_row_indices(np.asarray(vectors.offsets)),
        *map(np.asarray, vectors.flatten().flatten())
    )
    folds = np.arange(len(example_labels)) % NUM_FOLDS
    votes = np.zeros((len(example_labels), 3))
    for fold in range(NUM_FOLDS):
        fold_neighbours = _NeighbourIndex.fit(
            counts, example_labels, folds != fold, idf, g_threshold, k
        )
        matches = fold_neighbours.search(
            counts.where(folds[counts.rows] == fold), len(example_labels)
        )
        votes[folds == fold] = fold_neighbours.votes(*matches)[folds == fold]
    neighbours = _NeighbourIndex.fit(
        counts, example_labels, folds >= 0, idf, g_threshold, k
    )
    return ToxicityModel(
        vocabulary,
        neighbours,
        np.asarray(examples["doc_id"], np.int64),
        _calibrate(votes, example_labels),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, plus the matched ``terms`` and nearest examples (``evidence``) that explain them.

    Requires no shuffle and never truncates text. A text without indexed terms, including a null or empty one,
    has no neighbours and scores the proportion of toxic examples among such texts. Ties between neighbours
    are broken deterministically, so identical texts get identical scores. Empty input gives empty output.
    Other columns pass through, nulls included, but existing columns with the output names are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    result_struct = map_column(
        docs.sparkSession, predict, "text", _PREDICTION_SCHEMA
    ).alias("verdict")
    scored = docs.drop("score", "predicted", "terms", "evidence").select(
        row_struct(), result_struct
    )
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "row.*", "verdict.score", predicted, "verdict.terms", "verdict.evidence"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every document's toxicity score and supporting evidence, with a third of the labels held out."""
    docs = read_documents(spark, input_dir)
    model = fit_toxicity(docs, read_labels(spark, input_dir).where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted", "terms", "evidence"
    )
