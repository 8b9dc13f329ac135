"""Quality rules judged by host.

A single odd document says little, a host whose documents keep failing says a lot.
Every document is held against simple rules; the failures are added up by host; and
each host's rate is shrunk towards the usual rate by a beta prior fitted to all
hosts, so that a host with few documents isn't judged by one bad page.  Documents
of hosts over ``most`` are rejected, and so are those that break a base rule.

A null text has no words and so breaks a base rule.  Documents without a host are
pooled as one.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.text import MULTIPLIER, WHITE_SPACE, WORD, mix, powers, slices, word_hashes
from procura.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """How many words lie in a window of ``size`` words that the text has twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    windows = np.zeros(n, WORD)
    for k, factor in enumerate(powers(MULTIPLIER, size + 1)[1:]):
        windows += words[k : k + n] * factor
    order = np.argsort(mix(windows), kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(n + 1, np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    steps = np.concatenate([again[:n], np.zeros(size, np.int64)])
    steps[size:] -= again[:n]
    return int(np.count_nonzero(np.cumsum(steps)))


def measure(texts: list[str | None]) -> np.ndarray:
    """``COUNTS`` of each text, one row each."""
    words, counts = word_hashes(texts, WHITE_SPACE)
    ends, out = np.cumsum(counts), np.zeros((len(texts), len(COUNTS)), np.int64)
    for i, text in enumerate(texts):
        if counts[i]:
            lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
            out[i] = (
                counts[i],
                len(text) - sum(map(text.count, " \t\n\v\f\r")),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words[ends[i] - counts[i] : ends[i]]),
            )
    return out


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column."""

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(measure(part) for part in slices(texts))])
            yield pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(COUNTS))], list(COUNTS))

    return count(text)


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rules_broken() -> Column:
    """Whether a document breaks any rule that counts against its host."""
    return (
        base_failed()
        | (F.col("n_symbols") * 10 > F.col("n_words") * 3)
        | (F.col("word_chars") > F.col("n_words") * 15)
        | (F.col("n_dup_lines") > 10)
    )


def host_verdicts(documents: DataFrame, most: float = 0.5) -> DataFrame:
    """``(host, documents, failures, rate, rejected)`` from rows with ``host`` and ``broken``.

    The prior's mean and strength match the mean and variance of the hosts' own rates, each
    weighed by its documents, less the variance that chance gives them.
    """
    hosts = documents.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("broken").cast("long")).alias("failures"))
    n, failures = F.col("documents"), F.col("failures")
    prior = hosts.agg(
        (F.sum(failures) / F.sum(n)).alias("mean"), (F.sum(failures * failures / n) / F.sum(n)).alias("square"), (F.count("*") / F.sum(n)).alias("per")
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    true_spread = F.greatest(F.col("square") - F.col("mean") ** 2 - chance * F.col("per"), chance / 1000)
    strength = F.when(chance > 0, F.greatest(chance / true_spread - 1, F.lit(1.0))).otherwise(1.0)
    rate = (F.col("failures") + F.col("mean") * F.col("strength")) / (n + F.col("strength"))
    return (
        hosts.crossJoin(F.broadcast(prior.select("mean", strength.alias("strength"))))  # the prior is one row
        .withColumn("rate", rate)
        .select("host", "documents", "failures", "rate", (F.col("rate") > most).alias("rejected"))
    )


def judge(documents: DataFrame, host: str, most: float = 0.5) -> DataFrame:
    """For each document its counts, ``base_failed``, its host's rate and ``kept``."""
    rows = documents.select("doc_id", F.col(host).alias("host"), text_counts(F.col("text")).alias("c")).select("doc_id", "host", "c.*")
    # Texts are read once; the few numbers of each are written, then used for hosts and for documents.
    rows = materialize(rows)
    verdicts = host_verdicts(rows.withColumn("broken", rules_broken()), most).select(F.col("host").alias("of"), "rate", "rejected")
    joined = rows.join(verdicts, F.col("host").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~F.col("rejected"))
