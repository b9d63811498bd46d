"""Sentence-level support vector machine using a Nystrom approximation of a subsequence kernel.

The kernel of two sentences is the sum of the string kernels of their words. A sentence's margin is
therefore a sum of word scores, and each distinct word is evaluated against the landmarks only once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from lureline.llm.arrays import (
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix_hash64,
    window_hashes,
)
from lureline.llm.sentences import Sentences
from lureline.llm.string_kernel import LandmarkIndex, encode_with_boundary_markers

# Landmarks are the words most associated with toxic texts, plus the clean words most easily confused with them.
NUM_TOXIC_LANDMARKS = 192
NUM_CLEAN_LANDMARKS = 192
# Cap on toxic training sentences. All clean sentences are eligible, with the hardest negatives mined first.
MAX_TOXIC_SENTENCES = 5000

# Fixed rather than learnt, so that a sentence with no similarity to any landmark is clean by a full margin.
BIAS = -1.0

_MAX_CACHED_WORDS = 400_000
_SVM_PENALTY = 3.0
_NUM_OBFUSCATED_WORDS = 2000
_MINING_ROUNDS = 4
_MINED_SENTENCES = 2500
_CUE_NGRAM_LENGTHS = (4, 5, 6, 8)
_MIN_CUE_ODDS = 25
# Candidate length penalties, all small enough that length alone cannot outweigh a clear insult. They tie
# on single-sentence training data, in which case the first is used.
_ALLOWANCES = (0.75, 0.5, 0.25, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. A sentence's margin is ``BIAS`` plus the sum of each word's kernel row times ``coefficients``."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    # Length penalty, multiplied by log(sentence count), because longer texts are more likely to have a chance match.
    allowance: float = 0.0

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the margin of its sentence."""
        return self.landmarks.expansion(words, self.coefficients)


class ToxicityScorer:
    """Scores successive batches of texts, keeping a bounded cache of word scores."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._known = pa.array([], pa.string())
        self._known_scores = np.zeros(0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of each text's length-penalised margin. Texts with no words score 0."""
        sentences = Sentences.of(texts)
        scores = np.zeros(len(texts))
        rows, text_margins, log_sentence_counts = _aggregate_sentence_margins(
            sentences, self._word_scores(sentences.vocabulary)
        )
        scores[rows] = (
            1
            + np.tanh((text_margins - self._model.allowance * log_sentence_counts) / 2)
        ) / 2
        return scores

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        n_cached = len(self._known)
        merged = pa.concat_arrays([self._known, words]).dictionary_encode()
        scores = np.append(
            self._known_scores, self._model.word_scores(merged.dictionary[n_cached:])
        )
        self._known, self._known_scores = (
            merged.dictionary[:_MAX_CACHED_WORDS],
            scores[:_MAX_CACHED_WORDS],
        )
        return scores[merged.indices[n_cached:].to_numpy()]


def train(texts: pa.Array | pa.ChunkedArray, is_toxic: np.ndarray) -> ToxicityModel:
    """Fit the model to labelled texts, which may be single sentences or whole documents.

    Every sentence in a clean text is labelled clean. A sentence in a toxic text is labelled toxic if it is
    the only sentence or contains a cue word (see ``_score_cue_words``). The training data is augmented with
    cue words that have random letters inserted. If either class is missing, the model classifies everything
    as clean.
    """
    sentences = _drop_near_duplicate_texts(Sentences.of_many(texts), is_toxic)
    in_toxic_text = is_toxic[sentences.row]
    cue_scores = _score_cue_words(sentences, in_toxic_text)
    is_cue_word = cue_scores >= 1
    is_only_sentence = np.bincount(sentences.row)[sentences.row] == 1
    toxic_idx = np.flatnonzero(
        in_toxic_text & (is_only_sentence | (sentences.total(is_cue_word) > 0))
    )
    negatives = sentences.take(np.flatnonzero(~in_toxic_text))
    if not (is_cue_word.any() and len(toxic_idx) and len(negatives.lengths)):
        return ToxicityModel(LandmarkIndex(pa.array([], pa.string())), np.zeros(0))

    rng = np.random.default_rng(0)
    cue_words = sentences.vocabulary.take(
        np.argsort(-cue_scores, kind="stable")[: is_cue_word.sum()]
    )
    sampled_words = sentences.vocabulary.take(
        rng.choice(
            len(cue_scores), _NUM_OBFUSCATED_WORDS, p=cue_scores / cue_scores.sum()
        )
    )
    positives = [
        sentences.take(rng.permutation(toxic_idx)[:MAX_TOXIC_SENTENCES]),
        _obfuscate_words(sampled_words, rng),
    ]
    landmarks = cue_words[:NUM_TOXIC_LANDMARKS]
    mined_idx = rng.permutation(len(negatives.lengths))[:_MINED_SENTENCES]
    for _ in range(_MINING_ROUNDS):
        model = _fit(LandmarkIndex(landmarks), positives, negatives.take(mined_idx))
        word_scores = model.word_scores(negatives.vocabulary)
        hard_negative_words = negatives.vocabulary.take(
            np.argsort(-word_scores, kind="stable")[:NUM_CLEAN_LANDMARKS]
        )
        max_landmarks = len(landmarks) + NUM_CLEAN_LANDMARKS // _MINING_ROUNDS
        landmarks = pa.concat_arrays([landmarks, hard_negative_words]).unique()[
            :max_landmarks
        ]
        mined_idx = np.union1d(
            mined_idx,
            np.argsort(-negatives.total(word_scores), kind="stable")[:_MINED_SENTENCES],
        )
    model = _fit(LandmarkIndex(landmarks), positives, negatives.take(mined_idx))

    rows, text_margins, log_sentence_counts = _aggregate_sentence_margins(
        sentences, model.word_scores(sentences.vocabulary)
    )
    losses = np.logaddexp(
        0,
        np.where(is_toxic[rows], -1, 1)
        * (text_margins - np.outer(_ALLOWANCES, log_sentence_counts)),
    )
    return replace(model, allowance=_ALLOWANCES[losses.sum(axis=1).argmin()])


def fit_squared_hinge_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Find the weights that minimise ``|w|^2 / 2 + penalty * sum(max(0, 1 - y * (w @ x + BIAS))^2)`` by damped Newton steps."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + penalty * np.square(hinge_losses(weights)).sum()

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ weights.astype(features.dtype) + BIAS), 0
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = hinge_losses(weights) > 0
        support_vectors = features[is_support]
        hessian = (
            np.eye(len(weights)) / (2 * penalty) + support_vectors.T @ support_vectors
        )
        step = (
            np.linalg.solve(
                hessian,
                (labels[is_support] - BIAS).astype(support_vectors.dtype)
                @ support_vectors,
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(8)), key=objective
        )
        if objective(next_weights) >= objective(weights):
            return weights
        weights = next_weights


def _aggregate_sentence_margins(
    sentences: Sentences, word_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text with words, return its row, its top margin plus the second if positive, and its log sentence count."""
    margins, (starts, counts) = BIAS + sentences.total(word_scores), find_runs(
        sentences.row
    )
    sorted_margins = np.append(margins[np.lexsort((-margins, sentences.row))], 0)
    second_highest = np.where(counts > 1, sorted_margins[starts + 1], 0).clip(min=0)
    return (
        sentences.row[starts],
        sorted_margins[starts] + second_highest,
        np.log(counts),
    )


def _fit(
    landmarks: LandmarkIndex, positives: list[Sentences], negatives: Sentences
) -> ToxicityModel:
    projection = landmarks.nystrom_map()
    labels = np.repeat(
        [1.0, -1.0],
        [sum(len(part.lengths) for part in positives), len(negatives.lengths)],
    )
    features = np.empty((len(labels), projection.shape[1]), np.float32)
    row_offset = 0
    for sentences in (*positives, negatives):
        for rows in np.array_split(
            np.arange(len(sentences.lengths)), len(sentences.lengths) // 500 + 1
        ):
            batch = sentences.take(rows)
            features[row_offset : row_offset + len(rows)] = (
                batch.total(landmarks.kernel(batch.vocabulary)) @ projection
            )
            row_offset += len(rows)
    return ToxicityModel(
        landmarks, projection @ fit_squared_hinge_svm(features, labels, _SVM_PENALTY)
    )


def _score_cue_words(sentences: Sentences, in_toxic_text: np.ndarray) -> np.ndarray:
    """Return each vocabulary word's document frequency in toxic texts, or zero if it contains no cue.

    A cue is a character n-gram that is many times more frequent in toxic texts, by a statistically significant
    amount. If there are too few labels for any n-gram to be significant, the strongest ones are used.
    """
    vocab_size = len(sentences.vocabulary)
    clean_doc_freq, toxic_doc_freq = _count_document_frequencies(
        sentences, in_toxic_text
    )
    if not (clean_doc_freq.any() and toxic_doc_freq.any()):
        return np.zeros(vocab_size)

    code_points, lengths = encode_with_boundary_markers(sentences.vocabulary)
    strengths = np.max(
        [
            _cue_strengths(
                code_points, lengths, ngram_size, toxic_doc_freq, clean_doc_freq
            )
            for ngram_size in _CUE_NGRAM_LENGTHS
        ],
        axis=0,
    )
    threshold = min(np.log(len(code_points)), strengths.max() / 2)
    return np.where(strengths > threshold, toxic_doc_freq, 0)


def _count_document_frequencies(
    sentences: Sentences, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Count the clean texts and the toxic texts that contain each vocabulary word."""
    vocab_size = len(sentences.vocabulary)
    doc_word_keys = (
        np.repeat((2 * sentences.row + in_toxic_text) * vocab_size, sentences.lengths)
        + sentences.words
    )
    doc_word_keys.sort()
    return np.bincount(
        doc_word_keys[find_runs(doc_word_keys)[0]] % (2 * vocab_size),
        minlength=2 * vocab_size,
    ).reshape(2, vocab_size)


def _cue_strengths(
    code_points: np.ndarray,
    lengths: np.ndarray,
    ngram_size: int,
    toxic_doc_freq: np.ndarray,
    clean_doc_freq: np.ndarray,
) -> np.ndarray:
    """Return each word's highest log-likelihood ratio among its n-grams with a toxic odds ratio of at least ``_MIN_CUE_ODDS``."""
    ngram_counts = np.maximum(lengths - ngram_size + 1, 0)
    hashes = window_hashes(code_points, ngram_size)[
        concat_ranges(offsets(lengths)[:-1], ngram_counts)
    ]
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    toxic_counts, clean_counts = (
        np.bincount(ngram_ids, np.repeat(doc_freq, ngram_counts))
        for doc_freq in (toxic_doc_freq, clean_doc_freq)
    )
    base_rate = toxic_doc_freq.sum() / (toxic_doc_freq.sum() + clean_doc_freq.sum())
    toxic_rate = (toxic_counts / (toxic_counts + clean_counts)).clip(1e-9, 1 - 1e-9)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    llr[toxic_counts * (1 - base_rate) < _MIN_CUE_ODDS * clean_counts * base_rate] = 0
    strengths = np.zeros(len(lengths))
    np.maximum.at(strengths, segment_ids(ngram_counts), llr[ngram_ids])
    return strengths


def _drop_near_duplicate_texts(sentences: Sentences, is_toxic: np.ndarray) -> Sentences:
    """Drop texts that share both their label and a MinHash band with an earlier text.

    Otherwise, every word of a heavily duplicated text would look like a cue.
    """
    shingle_hashes = window_hashes(np.pad(sentences.words, (0, 2)).astype(np.uint32), 3)
    first_sentences, _ = find_runs(sentences.row)
    rows = sentences.row[first_sentences]
    starts = offsets(sentences.lengths)[first_sentences]
    unique_rows = rows
    for band in mix_hash64(np.arange(16)).reshape(8, 2) | np.uint64(1):
        minhash_a, minhash_b = (
            np.minimum.reduceat(shingle_hashes * multiplier, starts)
            for multiplier in band
        )
        unique_rows = np.intersect1d(
            unique_rows,
            rows[
                np.unique(minhash_a ^ minhash_b ^ is_toxic[rows], return_index=True)[1]
            ],
        )
    return sentences.take(np.flatnonzero(np.isin(sentences.row, unique_rows)))


def _obfuscate_words(words: pa.Array, rng: np.random.Generator) -> Sentences:
    """Insert random letters into each word, up to one per three characters, and return them as one-word sentences."""
    word_letters = [list(word) for word in words.to_pylist()]
    for letters in word_letters:
        for _ in range(1 + rng.integers(max(1, len(letters) // 3))):
            letters.insert(
                rng.integers(1, len(letters)), chr(ord("a") + rng.integers(26))
            )
    word_idx = np.arange(len(words))
    return Sentences(
        pa.array(map("".join, word_letters)), word_idx, np.ones_like(word_idx), word_idx
    )
