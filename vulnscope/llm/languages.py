"""Language identification for texts that may mix languages.

A text's n-grams come from a mixture of the languages' n-gram models.
Expectation-maximisation estimates the proportions: every n-gram is shared out to the languages by
their current proportion and likelihood, and the shares are summed anew. Of the
nested sets of the strongest languages, the one with the best penalised
likelihood is chosen. Larger sets are tried until none can win any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnscope.llm.grams import class_counts, gram_counts, log_shares
from vulnscope.llm.frames import quoted, with_columns

WIDTH, ROUNDS = 3, 8
#: What each further language of a text costs per log of the text's n-grams.
PENALTY = 4.0
#: N-gram bins times languages that are worked on at once.
AT_ONCE = 1 << 20
UNKNOWN = "und"


def train_languages(texts: DataFrame) -> dict[str, np.ndarray]:
    """N-gram models by language from all rows of ``(text, class)``; rows with a null class are left out."""
    return {k: log_shares(v) for k, v in class_counts(texts.where(F.col("class").isNotNull()), WIDTH).items()}


def _mixture(likely: np.ndarray, counts: np.ndarray, starts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per language and text after some rounds, and the log-likelihood of each text."""
    sizes, total = np.diff([*starts, likely.shape[1]]), np.add.reduceat(counts, starts)
    for _ in range(ROUNDS):
        joint = np.repeat(share, sizes, axis=1) * likely
        joint *= counts / np.maximum(joint.sum(axis=0), 1e-300)
        share = np.add.reduceat(joint, starts, axis=1) / total
    mixed = (np.repeat(share, sizes, axis=1) * likely).sum(axis=0)
    return share, np.add.reduceat(counts * np.log(np.maximum(mixed, 1e-300)), starts)


def _ceiling(likely: np.ndarray, counts: np.ndarray, starts: np.ndarray, share: np.ndarray, fit: np.ndarray) -> np.ndarray:
    """A log-likelihood per text that no proportions exceed, from any proportions and their fit.

    By Jensen's inequality the fit can rise by at most the log of the steepest
    language's mean gain, once per n-gram.
    """
    total = np.add.reduceat(counts, starts)
    mixed = (np.repeat(share, np.diff([*starts, likely.shape[1]]), axis=1) * likely).sum(axis=0)
    gain = np.add.reduceat(likely * (counts / np.maximum(mixed, 1e-300)), starts, axis=1) / total
    return fit + total * np.log(gain.max(axis=0))


def mixture_shares(grams: list[tuple[np.ndarray, np.ndarray]], models: np.ndarray) -> np.ndarray:
    """Language proportions, one column per text; languages outside the chosen set have 0."""
    counts = np.concatenate([c for _, c in grams]).astype(float)
    sizes = np.array([len(b) for b, _ in grams])
    starts = np.cumsum(sizes) - sizes
    logs = models[:, np.concatenate([b for b, _ in grams])]
    # Only ratios between languages matter, so each n-gram is scaled to its best language.
    likely = np.exp(logs - logs.max(axis=0))
    full, fit = _mixture(likely, counts, starts, np.full((len(models), len(grams)), 1 / len(models)))
    most = _ceiling(likely, counts, starts, full, fit)
    rank = (-full).argsort(axis=0, kind="stable").argsort(axis=0, kind="stable")
    cost = PENALTY * np.log1p(np.add.reduceat(counts, starts))
    best, chosen, left = np.full(len(grams), -np.inf), full.copy(), np.arange(len(grams))
    for k in range(1, len(models) + 1):
        # Only texts for which a set of k languages or more can still win go on.
        hopeful = most[left] - k * cost[left] > best[left]
        if not hopeful.all():
            held = np.repeat(hopeful, sizes[left])
            likely, counts, left = likely[:, held], counts[held], left[hopeful]
        if not len(left):
            break
        start = np.where(rank[:, left] < k, np.maximum(full[:, left], 1e-6), 0)
        share, fit = _mixture(likely, counts, np.cumsum(sizes[left]) - sizes[left], start / start.sum(axis=0))
        better = fit - k * cost[left] > best[left]
        best[left[better]], chosen[:, left[better]] = (fit - k * cost[left])[better], share[:, better]
    return chosen


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, models: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to every row.

    ``lang_shares`` maps the chosen languages to their proportions, ``lang_pred`` is the largest and
    ``score`` its proportion. A text that is null or has no letter gets ``und``
    and 0, and so does every text when no language was learned. Other columns stay; an
    empty table gives an empty table.
    """
    names, table = list(models), np.array(list(models.values()))

    @pandas_udf("lang string, score double, shares map<string,double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, held, size = [], [], 0
            for text in texts:
                held.append(gram_counts(text, WIDTH))
                size += len(held[-1][0]) * len(names)
                if size > AT_ONCE:
                    rows += labelled(held)
                    held, size = [], 0
            yield pd.DataFrame(rows + labelled(held), columns=["lang", "score", "shares"])

    def labelled(held: list) -> list[tuple]:
        found = []
        for share in mixture_shares(held, table).T if held else []:
            top = int(share.argmax())
            found.append((names[top], min(1.0, float(share[top])), {names[k]: float(share[k]) for k in np.flatnonzero(share)}))
        return found

    text = F.col(quoted(text_col))
    letters = has_letter(text) & F.lit(bool(names))
    found = identify(F.when(letters, text).otherwise("")) if names else F.lit(None).cast("struct<lang:string,score:double,shares:map<string,double>>")
    return with_columns(
        with_columns(docs, {"lang_found": found}),
        {
            "lang_pred": F.when(letters, F.col("lang_found.lang")).otherwise(UNKNOWN),
            "score": F.when(letters, F.col("lang_found.score")).otherwise(0.0),
            "lang_shares": F.when(letters, F.col("lang_found.shares")),
        },
    ).drop("lang_found")
