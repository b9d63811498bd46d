"""Single-process reference implementation that computes expected job results row by row.

Cleaning and signals use the DuckDB queries. Terms, features and models, which cannot be expressed
in SQL, are computed from their definitions with dictionaries and a simple Newton solver.
"""

import email.policy
import io
import math
import unicodedata
from collections import Counter
from functools import cache, cached_property
from itertools import groupby, pairwise

import numpy as np

from lureline.operators.signals import SIGNALS
from lureline.operators.verdicts import SIGNAL_DESCRIPTIONS
from lureline.plans import corpus_sql, intake_sql, signals_sql
from tests.support import read_rows, run_sql

FIELDS = {"body": "text", "subject": "subject"}


def tokenize(text):
    normalized_chars = [
        c
        for c in unicodedata.normalize("NFKD", (text or "").lower())
        if unicodedata.combining(c) == 0
    ]
    runs = groupby(
        normalized_chars, key=lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    )
    return [word for is_word, run in runs if is_word and len(word := "".join(run)) > 1]


@cache
def terms(text):
    words = tokenize(text)
    return Counter(words + [" ".join(pair) for pair in pairwise(words)])


def count_terms(emails):
    """Return the collection frequency and document frequency of each (field, term) pair."""
    collection_freq, doc_freq = Counter(), Counter()
    for row in emails:
        for field, column in FIELDS.items():
            for term, n in terms(row[column]).items():
                collection_freq[field, term] += n
                doc_freq[field, term] += 1
    return collection_freq, doc_freq


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def sigmoid(x):
    return 0.5 + 0.5 * np.tanh(np.asarray(x) / 2)


def parse_file(path, content):
    return (
        parse_mime(content)
        if path.lower().endswith(".eml")
        else {**parse_text(content), "readable": True}
    )


def parse_mime(content):
    """Parse a MIME message with the standard library's full header and content API, which the jobs do not use."""

    def extract_inline_texts(part):
        if part.is_multipart():
            return [
                text
                for child in part.get_payload()
                for text in extract_inline_texts(child)
                if text
            ]
        is_attachment = "attachment" in part.get("content-disposition", "").lower()
        return (
            [part.get_content()]
            if part.get_content_type() == "text/plain" and not is_attachment
            else []
        )

    message = email.message_from_binary_file(
        io.BytesIO(content), policy=email.policy.default
    )
    try:
        texts = (
            [message.get_content()]
            if message.get_content_maintype() == "text"
            else extract_inline_texts(message)
        )
        body = "\n".join(texts).strip()
    except LookupError:
        body = None
    subject, sender = (message.get(name, "").strip() for name in ("subject", "from"))
    return {
        "subject": subject,
        "sender": sender,
        "body": body,
        "readable": body is not None,
    }


def parse_text(content):
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8", "replace").read()
    lines = text.splitlines()
    headers = {"subject": "", "from": ""}
    body_start = 0
    for line_number, line in zip(range(1, 21), map(str.strip, lines)):
        name, colon, value = line.partition(":")
        if colon and headers.get(name.lower()) == "":
            headers[name.lower()], body_start = value.strip(), line_number
        if not line and any(headers.values()):
            body_start = line_number
            break
    body = "\n".join(lines[body_start:]) if any(headers.values()) else text
    return {
        "subject": headers["subject"],
        "sender": headers["from"],
        "body": body.strip(),
    }


class FeatureExtractor:
    """Extract TF-IDF features and max-abs scaled signals.

    ``vocabulary`` maps (field, term) to (feature index, IDF).
    ``scales`` maps a signal name to (feature index, divisor).
    """

    def __init__(self, vocabulary, scales):
        self.vocabulary, self.scales = vocabulary, scales
        self.names = [f"{field[:4]}_{term}" for field, term in vocabulary] + list(
            scales
        )
        self.blocks = [field for field, _ in vocabulary] + ["hand_crafted"] * len(
            scales
        )

    @classmethod
    def fit(cls, train_rows):
        collection_freq, doc_freq = count_terms(train_rows)
        selected_terms = []
        for field, min_df, max_features in (("body", 5, 10_000), ("subject", 3, 2_000)):
            candidates = [
                key
                for key in collection_freq
                if key[0] == field and doc_freq[key] >= min_df
            ]
            selected_terms += sorted(
                sorted(candidates, key=lambda key: (-collection_freq[key], key))[
                    :max_features
                ]
            )
        vocabulary = {
            key: (n, math.log((1 + len(train_rows)) / (1 + doc_freq[key])) + 1)
            for n, key in enumerate(selected_terms)
        }
        max_abs = {
            name: float(max((abs(row[name]) for row in train_rows), default=0) or 1)
            for name in SIGNALS
        }
        return cls(
            vocabulary,
            {
                name: (len(selected_terms) + n, max_abs[name])
                for n, name in enumerate(SIGNALS)
            },
        )

    def weights(self, row, field):
        """Return the count and L2-normalized TF-IDF weight of each in-vocabulary term."""
        counts = {
            term: n
            for term, n in terms(row[FIELDS[field]]).items()
            if (field, term) in self.vocabulary
        }
        tfidf = {
            term: (1 + math.log(n)) * self.vocabulary[field, term][1]
            for term, n in counts.items()
        }
        norm = math.hypot(*tfidf.values())
        return {term: (counts[term], weight / norm) for term, weight in tfidf.items()}

    def features(self, row):
        values = {
            idx: row[name] / scale
            for name, (idx, scale) in self.scales.items()
            if row[name]
        }
        for field in FIELDS:
            values |= {
                self.vocabulary[field, term][0]: w
                for term, (_, w) in self.weights(row, field).items()
            }
        return dict(sorted(values.items()))


class FeatureMatrix:
    """Sparse feature matrix in COO format, with a constant last column for the intercept."""

    def __init__(self, features, labels, width):
        entries = [
            (r, c, v)
            for r, row in enumerate(features)
            for c, v in (*row.items(), (width, 1.0))
        ]
        self.rows, self.columns, self.values = (
            np.array(part) for part in zip(*entries)
        )
        self.labels = np.array(labels)
        self.width = width + 1

    def times(self, weights):
        return np.bincount(self.rows, self.values * weights[self.columns])

    def transposed_times(self, vector):
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)

    def evaluate(self, model_type, c, weights):
        """Return the objective, the gradient and a Hessian-vector product function."""
        signed_labels = 2 * self.labels - 1
        sample_weights = (
            c * len(self.labels) / (2 * np.bincount(self.labels)[self.labels])
        )
        margins = signed_labels * self.times(weights)
        penalty_mask = np.append(np.ones(self.width - 1), model_type == "svm")
        if model_type == "svm":
            loss, loss_grad, loss_hess = (
                np.maximum(1 - margins, 0) ** 2,
                -2 * np.maximum(1 - margins, 0),
                2.0 * (margins < 1),
            )
        else:
            loss, loss_grad, loss_hess = (
                np.logaddexp(0, -margins),
                -sigmoid(-margins),
                sigmoid(margins) * sigmoid(-margins),
            )
        return (
            float(sample_weights @ loss + penalty_mask @ weights**2 / 2),
            self.transposed_times(sample_weights * loss_grad * signed_labels)
            + penalty_mask * weights,
            lambda vector: self.transposed_times(
                sample_weights * loss_hess * self.times(vector)
            )
            + penalty_mask * vector,
        )

    def solve(self, model_type, c):
        """Run Newton-CG to convergence and return the minimum objective and its weights."""
        weights = np.zeros(self.width)
        for _ in range(100):
            objective, gradient, hessian_product = self.evaluate(model_type, c, weights)
            if np.abs(gradient).max() < 1e-6:
                return objective, weights
            step = np.zeros(self.width)
            residual = gradient
            direction = gradient
            while (residual_sq_norm := residual @ residual) > 1e-4 * (
                gradient @ gradient
            ):
                hess_direction = hessian_product(direction)
                step_size = residual_sq_norm / (direction @ hess_direction)
                step = step + step_size * direction
                residual = residual - step_size * hess_direction
                direction = (
                    residual + direction * (residual @ residual) / residual_sq_norm
                )
            while self.evaluate(model_type, c, weights - step)[0] > objective * (
                1 + 1e-12
            ):
                step /= 2
            weights = weights - step
        raise AssertionError("the exact solver did not converge")


def fit_platt_scaling(labels, margins):
    """Fit the calibration sigmoid and return its slope and intercept."""
    labels = np.asarray(labels)
    margins = np.asarray(margins)
    targets = np.where(
        labels == 1,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / ((labels == 0).sum() + 2),
    )
    if len(set(labels)) == 1 or len(set(margins)) == 1:
        return 0.0, math.log(targets.mean() / (1 - targets.mean()))
    design = np.column_stack(
        [(margins - margins.mean()) / margins.std(), np.ones(len(margins))]
    )
    coef = np.zeros(2)
    for _ in range(200):
        p = sigmoid(design @ coef)
        coef -= 0.5 * np.linalg.solve(
            (design.T * p * (1 - p)) @ design, design.T @ (p - targets)
        )
    return float(coef[0] / margins.std()), float(
        coef[1] - coef[0] * margins.mean() / margins.std()
    )


def score_message(row, extractor, folds):
    """Return the message with its scores, verdict, explanation and warnings.

    Each fold's ``coef`` maps a feature index to its weight.
    """
    features = extractor.features(row)
    margins = [
        f["intercept"] + sum(v * f["coef"].get(idx, 0) for idx, v in features.items())
        for f in folds
    ]
    probabilities = [
        float(sigmoid(f["calib_a"] * margin + f["calib_b"]))
        for f, margin in zip(folds, margins)
    ]
    probability = sum(probabilities) / len(folds)
    predicted_sign = 1 if probability > 0.5 else -1
    contributions = {
        name: features.get(idx, 0) * (sum(f["coef"][idx] for f in folds) / len(folds))
        for name, (idx, _) in extractor.scales.items()
    }
    top_signals = sorted(
        contributions,
        key=lambda name: (abs(contributions[name]), extractor.scales[name][0]),
        reverse=True,
    )[:5]
    explanation_signals = [
        name for name in top_signals if contributions[name] * predicted_sign > 0
    ][:3] or top_signals[:1]
    descriptions = [
        SIGNAL_DESCRIPTIONS.get(name, name.replace("_", " "))
        for name in explanation_signals
    ]
    template = [
        "signal was {}",
        "signals were {} and {}",
        "signals were {}, {}, and {}",
    ][len(explanation_signals) - 1]
    n_words = len(row["text"].split())
    n_hits = sum(len(extractor.weights(row, field)) for field in FIELDS)
    length_warning = f"Very short email ({n_words} words). The model was trained on full-length emails; predictions on short"
    vocabulary_warning = f"Only {n_hits} vocabulary terms matched the training data. The email text may be too different"
    return {
        **row,
        "margins": margins,
        "probabilities": probabilities,
        "probability": probability,
        "predicted_label": int(predicted_sign == 1),
        "verdict": "PHISHING" if predicted_sign == 1 else "LEGITIMATE",
        "confidence": 50 + 100 * abs(probability - 0.5),
        "signals": top_signals,
        "explanation": f"The strongest {template}.".format(*descriptions),
        "word_count": n_words,
        "vocabulary_hits": n_hits,
        "warnings": [f"{length_warning} messages are less reliable."] * (n_words < 50)
        + [f"{vocabulary_warning} from the training corpus."] * (n_hits < 10),
    }


class ExpectedResults:
    """Lazily computed expected intermediate results for one directory of input tables."""

    def __init__(self, folder, **table_overrides):
        self.folder = folder
        self.replaced = table_overrides

    def sql(self, statement):
        return run_sql(self.folder, statement, **self.replaced).to_pylist()

    @cached_property
    def corpus(self):
        """Cleaned emails with their signals and, for training rows, their fold assignment."""
        signals = {row["row_id"]: row for row in self.sql(signals_sql.CORPUS_SIGNALS)}
        folds = {
            row["row_id"]: row["fold"] for row in self.sql(corpus_sql.STRATIFIED_FOLDS)
        }
        clean_rows = self.sql(corpus_sql.CLEAN_CORPUS)
        return [
            {**row, **signals[row["row_id"]], "fold": folds.get(row["row_id"])}
            for row in clean_rows
        ]

    @cached_property
    def train(self):
        return [row for row in self.corpus if row["split"] == "train"]

    @cached_property
    def test(self):
        return [row for row in self.corpus if row["split"] == "test"]

    @cached_property
    def extractor(self):
        return FeatureExtractor.fit(self.train)

    @cached_property
    def features(self):
        return {row["row_id"]: self.extractor.features(row) for row in self.corpus}

    def matrix(self, emails, feature_filter=lambda idx: True):
        features = [
            {
                idx: v
                for idx, v in self.features[row["row_id"]].items()
                if feature_filter(idx)
            }
            for row in emails
        ]
        return FeatureMatrix(
            features, [row["label"] for row in emails], len(self.extractor.names)
        )

    def fold_matrices(self, fold):
        """Return the training and validation matrices for a fold."""
        return [
            self.matrix(
                [row for row in self.train if (row["fold"] == fold) == is_validation]
            )
            for is_validation in (False, True)
        ]

    @cached_property
    def trained(self):
        """Per-fold parameters fitted by the reference solver, keyed by model name."""

        def build_fold(objective, weights, calib_a=1.0, calib_b=0.0):
            calibration = {"calib_a": calib_a, "calib_b": calib_b}
            *coef, intercept = weights.tolist()
            return {
                "objective": objective,
                "coef": dict(enumerate(coef)),
                "intercept": intercept,
                **calibration,
            }

        svm_folds = []
        for train_matrix, val_matrix in map(self.fold_matrices, range(3)):
            objective, weights = train_matrix.solve("svm", 0.1)
            svm_folds.append(
                build_fold(
                    objective,
                    weights,
                    *fit_platt_scaling(val_matrix.labels, val_matrix.times(weights)),
                )
            )
        return {
            "logistic": [build_fold(*self.matrix(self.train).solve("logistic", 1.0))],
            "svm": svm_folds,
        }

    @cached_property
    def test_predictions(self):
        return {
            model: [score_message(row, self.extractor, folds) for row in self.test]
            for model, folds in self.trained.items()
        }

    def mean_coef(self, model):
        """Return the reference model's coefficients averaged across folds, keyed by feature name."""
        means = np.mean(
            [list(fold["coef"].values()) for fold in self.trained[model]], axis=0
        )
        return dict(zip(self.extractor.names, means.tolist()))

    @cached_property
    def stored_extractor(self):
        return FeatureExtractor(
            {
                (r["field"], r["term"]): (r["idx"], r["idf"])
                for r in read_rows(self.folder, "model_vocabulary")
            },
            {
                r["feature"]: (r["idx"], r["maxabs"])
                for r in read_rows(self.folder, "model_scales")
            },
        )

    @cached_property
    def stored(self):
        """Per-fold parameters of the stored models, keyed by model name."""
        weights = read_rows(self.folder, "model_weights")
        models = {}
        for fold in read_rows(self.folder, "model_folds"):
            coef = {
                w["idx"]: w["coef"]
                for w in weights
                if (w["model"], w["fold"]) == (fold["model"], fold["fold"])
            }
            models.setdefault(fold["model"], []).append({**fold, "coef": coef})
        return models

    def measure(self, messages):
        """Deduplicate inbox messages, convert them to the corpus schema and add their signals."""
        rows_by_id = {row["message_id"]: dict(row) for row in messages}
        for row in run_sql(
            self.folder, intake_sql.INFERENCE_ROWS, inbox_messages=messages
        ).to_pylist():
            rows_by_id[row["message_id"]] |= row
        for signal in run_sql(
            self.folder, signals_sql.INBOX_SIGNAL_VALUES, inbox_messages=messages
        ).to_pylist():
            rows_by_id[signal["message_id"]][signal["feature"]] = signal["amount"]
        return list(rows_by_id.values())

    @cached_property
    def inbox(self):
        return self.measure(read_rows(self.folder, "inbox_messages"))

    @cached_property
    def inbox_verdicts(self):
        """Scored inbox messages, keyed by stored model name."""
        return {
            model: [
                score_message(row, self.stored_extractor, folds) for row in self.inbox
            ]
            for model, folds in self.stored.items()
        }

    @cached_property
    def files(self):
        """Rows of ``message_files`` with their parsed message fields."""
        files = read_rows(self.folder, "message_files")
        return [
            {**file, "message_id": n, **parse_file(file["path"], file["content"])}
            for n, file in enumerate(files)
        ]

    def file_verdicts(self, extractor, folds):
        null_verdict = dict.fromkeys(
            [
                "probability",
                "verdict",
                "confidence",
                "signals",
                "explanation",
                "warnings",
            ]
        )
        return [
            (
                score_message(row, extractor, folds)
                if row["readable"]
                else row | null_verdict
            )
            for row in self.measure(self.files)
        ]
