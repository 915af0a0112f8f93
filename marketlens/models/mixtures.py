"""The dense steps of a mixture of unigrams (Nigam et al., 2000), which run inside tasks.

Every language has a mixture of its own. Posts come as batches of a `language` number and a list
of `words`, which are numbered across all languages. A model has a row for each topic, with a
column for each word and then one for each language. It holds counts, or logarithms of shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _columns(posts: pa.RecordBatch, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For every use of a word or of a language, its post's position and its model column."""
    positions = np.arange(len(posts))
    repeated = np.repeat(positions, posts["words"].value_lengths().to_numpy())
    columns = np.append(
        posts["words"].flatten(), n_words + posts["language"].to_numpy()
    )
    return np.append(repeated, positions), columns.astype(np.intp)


def compute_responsibilities(
    posts: pa.RecordBatch, logs: np.ndarray, n_words: int
) -> tuple[np.ndarray, float]:
    """The chance of each topic (row) for each post (column), and the posts' log-likelihood."""
    positions, columns = _columns(posts, n_words)
    log_odds = np.array([np.bincount(positions, topic[columns]) for topic in logs])
    peaks = log_odds.max(axis=0)
    odds = np.exp(log_odds - peaks)
    return odds / odds.sum(axis=0), np.sum(peaks + np.log(odds.sum(axis=0)))


def accumulate_expected_counts(
    counts: np.ndarray, posts: pa.RecordBatch, logs: np.ndarray, n_words: int
) -> float:
    """Add the posts' expected counts to a model's, and return their log-likelihood."""
    positions, columns = _columns(posts, n_words)
    chances, log_likelihood = compute_responsibilities(posts, logs, n_words)
    for totals, topic in zip(counts, chances):
        np.add.at(totals, columns, topic[positions])
    return log_likelihood


def estimate(
    counts: np.ndarray, word_languages: np.ndarray, smoothing: float = 0.1
) -> np.ndarray:
    """Turn counts into the log-shares of words in a topic, and of topics in a language."""
    uses, posts = np.hsplit(counts + smoothing, [len(word_languages)])
    totals = np.array(
        [np.bincount(word_languages, topic)[word_languages] for topic in uses]
    )
    return np.log(np.hstack([uses / totals, posts / posts.sum(axis=0)]))
