"""Language of texts from all evidence at hand.

Bayesian fusion: the likelihood of the text under character models is combined
with the language that the document declares, with its address suffix and with
a prior for its host. The host's prior leans on that of its suffix, and the
suffix's on the whole corpus, the more the fewer texts they have. All counts come
from grouped aggregation of the text likelihoods over the whole corpus.

A text whose letters are far less likely under every model than that model's own
language is in none of them: it is foreign or garbled, and has no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared import release_memory, small_batches, stored

#: A text counts as this many independent pairs of bytes at most.
INDEPENDENT = 60
#: Texts that a parent's distribution counts for in a host's or suffix's prior.
SMOOTHING = 20.0
#: Log likelihood per pair of bytes that a text may lie below what its language's own texts have on average.
STRANGENESS = 2.5
#: Pairs of bytes that belong to words: ASCII letters, spaces and all other scripts.
_WORDY = np.array([b == 32 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_WORDY = (_WORDY[:, None] & _WORDY).ravel()

Models = dict[str, np.ndarray]
"""Log probability of every pair of UTF-8 bytes, by language."""


def learn_models(labelled: DataFrame, per_language: int = 2_000) -> Models:
    """Models from about ``per_language`` rows of each ``lang``; rows without a language or text are left out."""
    rows = labelled.select(F.lower(F.trim("lang")).alias("lang"), F.col("text").cast("string")).where(
        "length(text) > 0 AND lang RLIKE '^[a-z]{2,3}$'"
    )
    counts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}  # as many as there are language codes
    chosen = F.lit(False)
    for lang, count in counts.items():
        share = int(min(1.0, per_language / count) * 1_000_000)
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen[lang] = seen.get(lang, 0) + np.bincount(_pairs(text), minlength=1 << 16)
        for lang, total in seen.items():
            pairs = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "pair": pairs, "n": total[pairs]})

    found = rows.where(chosen).mapInPandas(count_pairs, "lang string, pair int, n long").groupBy("lang", "pair")
    with small_batches(labelled.sparkSession):
        table = found.agg(F.sum("n").alias("n")).toPandas()  # at most 65536 rows a language
    models = {}
    for lang, part in table.groupby("lang"):
        total = np.full(1 << 16, 0.5)
        total[part["pair"]] += part["n"]
        models[str(lang)] = np.log(total / total.sum()).astype(np.float32)
    return models


def _pairs(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint16)
    return (data[:-1] << 8) | data[1:]


def _usual(model: np.ndarray) -> tuple[float, float]:
    """Mean and deviation of the log likelihood of a pair in words of the model's language."""
    seen = _WORDY & (model > model.min())
    if not seen.any():
        return 0.0, 0.0
    logs = model[seen].astype(float)
    mean = np.average(logs, weights=np.exp(logs))
    return float(mean), float(np.sqrt(np.average((logs - mean) ** 2, weights=np.exp(logs))))


def _text_scores(text: Column, models: Models) -> Column:
    """Log likelihood of a text under each model; zeros, which say nothing, if it has no letter or fits no model."""
    table = np.stack(list(models.values()), axis=1)
    means, deviations = np.array([_usual(model) for model in models.values()]).T

    def score(text: str | None) -> np.ndarray:
        if not text or not any(map(str.isalpha, text)):
            return np.zeros(table.shape[1])
        total, size = np.zeros(table.shape[1]), 0
        words, wordy = np.zeros(table.shape[1]), 0
        for start in range(0, len(text), 1_000_000):
            pairs = _pairs(text[start : start + 1_000_000])
            logs, inside = table[pairs], _WORDY[pairs]
            total, size = total + logs.sum(0), size + len(pairs)
            words, wordy = words + inside @ logs, wordy + int(inside.sum())
        # Short texts vary more.
        if wordy and (words / wordy < means - STRANGENESS - 3 * deviations / np.sqrt(wordy)).all():
            return np.zeros(table.shape[1])
        return total / size * min(size, INDEPENDENT)

    @F.pandas_udf("array<double>")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()
        for batch in texts:
            yield pd.Series([score(t) for t in batch], dtype=object)

    return scores(text)


def identify(rows: DataFrame, models: Models, least: float = 0.5) -> DataFrame:
    """Language of every row of ``id``, ``text``, ``declared``, ``suffix`` and ``host``.

    Returns ``id``, ``text_id`` (a hash of the text), ``language``,
    ``probability`` and ``accepted``. A row is rejected if its text has no
    letter, is in none of the models' languages, or no language reaches
    ``least``; without models all are. Missing evidence, be it null or
    empty, counts as one value of its own. Rows keep their number; equal rows
    get equal results. Other columns are ignored.
    """
    langs = list(models)

    def part(name: str) -> Column:
        return F.lower(F.trim(F.coalesce(F.col(name).cast("string"), F.lit("")))).alias(name)

    text = F.col("text").cast("string")
    if not models:
        return rows.select(
            "id", F.xxhash64(text).alias("text_id"), F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("double").alias("probability"), F.lit(False).alias("accepted"),
        )
    scored = rows.select(
        "id", F.xxhash64(text).alias("text_id"),
        F.regexp_extract(part("declared"), r"^[a-z]*", 0).alias("declared"), part("suffix"), part("host"),
        _text_scores(text, models).alias("scores"),
    )

    def shares(logs: Column) -> Column:
        odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))

    scored = scored.withColumn("readable", F.array_min("scores") < 0)
    with small_batches(rows.sparkSession):  # texts may be long, and so may the pages they come from
        scored = stored(scored.withColumn("shares", shares(F.col("scores"))), "language-scores")
    believed = scored.where("readable")
    sums = [F.sum(F.col("shares")[i]).alias(f"p{i}") for i in range(len(langs))]
    whole = believed.agg(*sums).first()
    total = sum(x or 0 for x in whole) + len(langs)
    overall = [((x or 0) + 1) / total for x in whole]

    def smoothed(counts: list[str], parent: list[Column]) -> list[Column]:
        """The counts' distribution, leaning on the parent's."""
        size = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in counts), F.lit(SMOOTHING))
        return [(F.coalesce(F.col(c), F.lit(0.0)) + SMOOTHING * p) / size for c, p in zip(counts, parent)]

    for name, key in (("d", ["declared"]), ("s", ["suffix"]), ("h", ["suffix", "host"])):
        counts = believed.groupBy(*key).agg(*sums)
        scored = scored.join(counts.toDF(*key, *(f"{name}{i}" for i in range(len(langs)))), key, "left")
    base = [F.lit(x) for x in overall]
    declared = smoothed([f"d{i}" for i in range(len(langs))], base)
    suffix = smoothed([f"s{i}" for i in range(len(langs))], base)
    host = smoothed([f"h{i}" for i in range(len(langs))], suffix)
    # The host's prior holds the suffix; the declared language adds what it says beyond the corpus.
    logs = [F.col("scores")[i] + F.log(host[i]) + F.log(declared[i] / base[i]) for i in range(len(langs))]
    names = F.array(*map(F.lit, langs))
    ranked = F.zip_with(shares(F.col("logs")), names, lambda p, lang: F.struct(p.alias("p"), lang.alias("l")))
    return scored.withColumn("logs", F.array(*logs)).withColumn("best", F.array_max(ranked)).select(
        "id", "text_id", F.when(F.col("readable"), F.col("best.l")).alias("language"),
        F.when(F.col("readable"), F.col("best.p")).alias("probability"),
        (F.col("readable") & (F.col("best.p") >= least)).alias("accepted"),
    )
