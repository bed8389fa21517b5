"""A text quality classifier made of rules that Spark evaluates as column expressions.

Small decision trees are grown on statistics of labelled texts.  Every path from a root
is a rule, a conjunction of bounds on the statistics.  A logistic model with a lasso
penalty gives most rules no weight; the others become one Spark expression.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.sampling import bounded_sample, hash_part
from pagetally.llm.words import portions, text_bytes, word_edges, word_hashes

STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
    "one_letter_words",
    "capitals",
    "digits",
    "symbols",
    "lines",
)

# So many rows of fired rules are widened to doubles at a time.
_ROWS = 2048

_BYTES = np.arange(256)
_CAPITAL = np.isin(_BYTES, np.arange(65, 91))
_DIGIT = np.isin(_BYTES, np.arange(48, 58))
_LINE = _BYTES == 10
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8))

Rule = tuple[tuple[str, bool, float], ...]


def statistics_of(texts: pa.Array) -> pa.Array:
    """The statistics of each text: its number of words, and shares of its words or bytes.

    All are 0 for a text without words.
    """
    found = np.concatenate([_statistics(x) for x in portions(texts)] or [np.zeros((0, len(STATISTICS)))])
    return pa.StructArray.from_arrays([pa.array(x) for x in found.T], names=list(STATISTICS))


def _statistics(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    starts, ends, ranges = word_edges(data, bounds)
    hashes = word_hashes(data, starts, ends)
    found = np.zeros((len(texts), len(STATISTICS)))
    for row, (a, b), (low, high) in zip(
        found, zip(ranges, ranges[1:]), zip(bounds, bounds[1:]), strict=False
    ):
        if a == b:
            continue
        own, lengths, letters = hashes[a:b], ends[a:b] - starts[a:b], data[low:high]
        counts = np.unique(own, return_counts=True)[1]
        row[:6] = (
            b - a,
            lengths.mean(),
            len(counts) / (b - a),
            counts.max() / (b - a),
            np.count_nonzero(own[1:] == own[:-1]) / (b - a),
            np.count_nonzero(lengths == 1) / (b - a),
        )
        row[6:] = [np.count_nonzero(x[letters]) / len(letters) for x in (_CAPITAL, _DIGIT, _SYMBOL, _LINE)]
    return found


def text_statistics(text: str) -> Column:
    """A column of the statistics of the texts in the column of this name."""
    return F.arrow_udf(statistics_of, ", ".join(f"{x} double" for x in STATISTICS))(text)


def grown_rules(values: np.ndarray, labels: np.ndarray, trees: int, depth: int) -> list[Rule]:
    """The paths of trees that are grown on bootstrap samples and random halves of the statistics."""
    random = np.random.default_rng(0)
    rules: dict[Rule, None] = {}

    def grow(rows: np.ndarray, path: Rule) -> None:
        target = labels[rows]
        if len(path) == depth or len(rows) < 20 or target.min() == target.max():
            return
        best = (0.0, 0, 0.0)
        for k in random.permutation(values.shape[1])[: values.shape[1] // 2]:
            column = values[rows, k]
            for bound in np.unique(np.quantile(column, np.arange(0.02, 1, 0.06))):
                above = column > bound
                n = np.count_nonzero(above)
                if 0 < n < len(rows):
                    ones = target[above].sum()
                    gain = (ones - n * target.mean()) ** 2 * len(rows) / (n * (len(rows) - n))
                    best = max(best, (gain, int(k), float(bound)))
        gain, k, bound = best
        if gain > 0:
            above = values[rows, k] > bound
            for side, part in ((True, rows[above]), (False, rows[~above])):
                rule = (*path, (STATISTICS[k], side, bound))
                rules[rule] = None
                grow(part, rule)

    for _ in range(trees):
        grow(random.integers(0, len(labels), len(labels)), ())
    return list(rules)


def fires(rule: Rule, values: np.ndarray) -> np.ndarray:
    """Which rows of statistics meet all of the rule's bounds."""
    sides = [(values[:, STATISTICS.index(k)] > bound) == side for k, side, bound in rule]
    return np.logical_and.reduce(sides)


def lasso_logistic(
    inputs: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400
) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model, by accelerated proximal gradient steps.

    inputs are booleans, which stay as they are: a step widens only some rows at a time.
    """
    n, width = inputs.shape
    rate = 4.0 / max(1.0, np.count_nonzero(inputs) / n + 1)
    weights = ahead = np.zeros(width)
    bias = ahead_bias = float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    momentum = 1.0
    for _ in range(steps):
        error, slope = np.empty(n), np.zeros(width)
        for low in range(0, n, _ROWS):
            part = slice(low, low + _ROWS)
            own = inputs[part].astype(float)
            error[part] = 1 / (1 + np.exp(-(own @ ahead + ahead_bias))) - labels[part]
            slope += own.T @ error[part]
        stepped = ahead - rate * slope / n
        new = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * penalty, 0)
        new_bias = ahead_bias - rate * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return bias, weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out_part: tuple[int, int] = (0, 5),
    max_rows: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.0005,
) -> tuple[float, dict[Rule, float]]:
    """Intercept and weighted rules, learned from at most about max_rows labelled documents.

    labels has doc_id and quality (0 or 1; rows with another value are left out), docs has
    doc_id and text.  Documents whose id hashes to part held_out_part[0] of held_out_part[1]
    teach nothing.  Without any labels, the model gives every text one half.
    """
    part, parts = held_out_part
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where(
        F.col("quality").isin(0, 1) & (hash_part("doc_id", parts) != part)
    )
    sample = bounded_sample(known, "doc_id", max_rows)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    if rows.empty:
        return 0.0, {}
    values, target = rows[list(STATISTICS)].to_numpy(), rows["quality"].to_numpy()
    rules = grown_rules(values, target, trees, depth)
    if not rules:
        return float(np.log((target.sum() + 1) / (len(target) - target.sum() + 1))), {}
    inputs = np.stack([fires(rule, values) for rule in rules], axis=1)
    bias, weights = lasso_logistic(inputs, target, penalty)
    return bias, {rule: float(w) for rule, w in zip(rules, weights, strict=True) if w}


def quality_score(model: tuple[float, dict[Rule, float]], statistics: Column) -> Column:
    """The probability of quality 1, as an expression over a column of text statistics."""
    bias, rules = model

    def weighted(rule: Rule, weight: float) -> Column:
        sides = [
            statistics[k] > bound if above else statistics[k] <= bound for k, above, bound in rule
        ]
        return F.when(reduce(Column.__and__, sides), F.lit(weight)).otherwise(F.lit(0.0))

    total = reduce(Column.__add__, [weighted(*x) for x in rules.items()], F.lit(bias))
    return 1 / (1 + F.exp(-total))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out_part: tuple[int, int] = (0, 5),
    threshold: float = 0.3,
) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs.

    Null and empty texts have statistics of 0 and are scored like any others.
    """
    model = fit_quality(docs, labels, held_out_part)
    return (
        docs.select(
            "doc_id",
            (hash_part("doc_id", held_out_part[1]) == held_out_part[0]).alias("held_out"),
            text_statistics("text").alias("statistics"),
        )
        .withColumn("score", quality_score(model, F.col("statistics")))
        .select(
            "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
        )
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of docs whose text scores at least the threshold, with all their columns."""
    model = fit_quality(docs, labels)
    return (
        docs.select(F.struct("*").alias("row"), text_statistics("text").alias("statistics"))
        .where(quality_score(model, F.col("statistics")) >= threshold)
        .select("row.*")
    )
